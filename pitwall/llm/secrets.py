"""Secret scans: candidates by pattern, false positives removed by a random forest.

Every long token that could be a credential is a candidate, and so is every value
assigned to a credential's name or standing as the password of an address, whatever
its length and characters.  A forest then judges it by its length, the transitions
between kinds of characters, how much of it frequent words of the corpus cover, its
look as a path or an identifier, and the words before and after it.  It is trained on
labelled findings; where none are given, findings that can be judged by their format
or by what they are assigned to serve as such.  Commit hashes, checksums and
identifiers look like keys and are told from them by their neighbours alone, so
examples of both kinds are always added.

All steps are DataFrame expressions and run inside the JVM.  The texts are read twice:
for the words and for the candidates.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pitwall.sources.tables import stage

#: 16 or more characters as in keys, hashes, identifiers and paths.
TOKEN = r"[A-Za-z0-9_+/\-][A-Za-z0-9_+/.\-]{14,}[A-Za-z0-9_+/\-]={0,2}"
#: Credentials that their issuers mark with a fixed prefix.
KNOWN_FORMATS = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abprs]-|^sk_live_|^AIza[A-Za-z0-9_\-]{35}$|^eyJ[A-Za-z0-9_\-]+\.eyJ"
#: A credential's name with an assignment.
NAMED = r"(?i)(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_\-]?key|auth|credential)s?[\"']?\s*[=:]\s*"
#: The same at the end of what precedes a token.
ASSIGNED = NAMED + r"[\"']?$"
#: The same with its value: what is in quotes, or else up to the next white space.
ASSIGNMENT = NAMED + r"""(?:"(?!")[^\r\n]+?(?<!\\)"(?!\w)|'(?!')[^\r\n]+?(?<!\\)'(?!\w)|\S*[^\s.,;"'])"""
#: Values that stand for a credential or say that there is none.
PLACEHOLDER = r"(?i)^(\*+|x{3,}|\.{3,}|<[^>]*>|\$?\{.*\}|\$\(.*\)|\$[A-Z_]+|%\w+%|null|none|nil|true|false|undefined|string|str)$"
#: An address with a password, up to its end.
WITH_PASSWORD = r"[A-Za-z][A-Za-z0-9+.\-]*://[^\s:/@]*:[^\s@/]+(?=@)"
PASSWORD_AHEAD = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^\s:/@]*:"
#: Forms of hashes and identifiers, and words beside them.
HASH_FORM = r"(?i)^([0-9a-f]{7,12}|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})$"
HASH_WORDS = r"(?i)(?:^|[^a-z])(commit|merge|revert|revision|rev|parent|tree|blob|head|branch|tag|sha-?\d*|md5|crc\d*|hash|checksum|digest|fingerprint|etag|integrity|uuid|guid|id|build|layer|image)s?(?:[^a-z]|$)"
MASK = "[secret]"

FEATURES = ["length", "digits", "uppers", "lowers", "others", "changes", "distinct", "vowels", "word_share", "slashes", "dots",
            "assigned", "named", "quoted", "known", "in_address", "hash_form", "hash_before", "hash_after"]


def _is_long(token: Column) -> Column:
    """Whether a token is a candidate wherever it stands."""
    return token.rlike(f"^{TOKEN}$") & token.rlike(r"\d")


def frequent_words(docs: DataFrame, text_col: str = "text", most: int = 2000, least: int = 10) -> list[str]:
    """The ``most`` frequent words of four to twelve small letters that occur ``least``
    times or more in the corpus, also as parts of names and paths."""
    words = docs.select(F.explode(F.split(text_col, "[^A-Za-z]+")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = words.where((F.col("n") >= least) & F.col("word").rlike("^[a-z]{4,12}$")).orderBy(F.desc("n"), "word").limit(most)
    return [r["word"] for r in words.collect()]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every candidate in whole texts: ``doc_id``, ``before``, ``token`` and ``after``.

    Long tokens have a digit; ``before`` is the two words ahead and what their own word
    begins with, ``after`` what it ends with and the two words that follow.  For other
    values assigned to a credential's name or standing in an address, ``before`` is that
    name and the assignment, or the address up to the value, as they stand in the text."""
    text = F.col(text_col)
    every = lambda pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    addresses = F.when(text.contains("://"), every(WITH_PASSWORD)).otherwise(F.array().cast("array<string>"))
    found = F.concat(every(ASSIGNMENT), addresses)
    values = docs.where(text.isNotNull()).select(F.col(id_col).alias("doc_id"), F.explode(found).alias("found"))
    address = F.regexp_extract("found", PASSWORD_AHEAD, 0)
    values = values.select("doc_id", "found", F.when(address != "", address).otherwise(F.regexp_extract("found", f"^{NAMED}[\"']?", 0)).alias("before"))
    token = F.expr("substring(found, length(before) + 1)")
    token = F.when(F.col("before").rlike("[\"']$"), F.regexp_replace(token, "[\"']$", "")).otherwise(token)
    values = values.select("doc_id", "before", token.alias("token"), F.lit("").alias("after")).where((F.length("token") > 0) & ~_is_long(F.col("token")))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.split(text_col, r"\s+").alias("words"))
    word = lambda i: F.coalesce(F.get("words", i), F.lit(""))
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: (F.length(word(i)) >= 16) & word(i).rlike(r"\d"))
    rows = rows.where(F.size("words") > 0).select("doc_id", "words", F.explode(places).alias("i"))
    i = F.col("i")
    rows = rows.select("doc_id", F.concat_ws(" ", word(i - 2), word(i - 1)).alias("ahead"), word(i).alias("word"), F.concat_ws(" ", word(i + 1), word(i + 2)).alias("behind"))
    rows = rows.select("*", F.explode(F.regexp_extract_all("word", F.lit(TOKEN), F.lit(0))).alias("token")).where(F.col("token").rlike(r"\d"))
    rows = rows.select("doc_id", F.concat_ws(" ", "ahead", F.expr("substring_index(word, token, 1)")).alias("before"), "token",
                       F.concat_ws(" ", F.expr("substring(word, locate(token, word) + length(token))"), "behind").alias("after"))
    return rows.unionByName(values)


def with_features(found: DataFrame, words: list[str]) -> DataFrame:
    """Numbers that describe each finding.  ``words`` is the dictionary."""
    token, before = F.col("token"), F.col("before")
    length = F.length(token).cast("double")
    count = lambda pattern: F.regexp_count(token, F.lit(pattern)).cast("double")
    # The longest words first, so that each covers as much as it can.
    uncovered = F.regexp_replace(F.lower(token), "|".join(sorted(words, key=lambda w: (-len(w), w))) or "$^", "")
    flag = lambda rule: F.coalesce(rule, F.lit(False)).cast("double")
    values: dict[str, Column] = {
        "length": length, "digits": count("[0-9]") / length, "uppers": count("[A-Z]") / length, "lowers": count("[a-z]") / length,
        "others": count("[^A-Za-z0-9]") / length, "changes": count("[0-9](?=[^0-9])|[^0-9](?=[0-9])|[a-z](?=[A-Z])|[A-Z](?=[a-z])") / length,
        "distinct": F.size(F.array_distinct(F.split(token, ""))) / length, "vowels": count("[aeiouAEIOU]") / length,
        "word_share": 1 - F.length(uncovered) / length, "slashes": count("/"), "dots": count(r"\."),
        "assigned": flag(before.rlike(r"[=:]\s?[\"']?$")), "named": flag(before.rlike(ASSIGNED)),
        "quoted": flag(before.rlike(r"[\"']$")), "known": flag(token.rlike(KNOWN_FORMATS)), "placeholder": flag(token.rlike(PLACEHOLDER)),
        "in_address": flag(before.rlike(r"://[^\s:/@]*:$")), "hash_form": flag(token.rlike(HASH_FORM)),
        "hash_before": flag(before.rlike(HASH_WORDS)), "hash_after": flag(F.col("after").rlike(HASH_WORDS))}
    return found.withColumns(values)


def hash_examples(spark: SparkSession, each: int = 100) -> DataFrame:
    """Labelled findings made by rule: hashes and identifiers beside a word that says so,
    and keys of the same forms assigned to a credential's name or without any such word."""
    forms = [F.sha1("x"), F.md5("x"), F.sha2("x", 256), F.regexp_replace(F.md5("x"), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")]
    beside = [("see commit ", " for details", 0.0), ("sha256: ", "", 0.0), ("the checksum is ", " of the file", 0.0), ("request id=", ", done", 0.0), ("file with ", " as its digest", 0.0),
              ("merge of ", " (commit)", 0.0), ('token = "', '" and', 1.0), ("api_key=", " then", 1.0), ("the secret: ", " here", 1.0), ("log in with ", " and go", 1.0)]
    rows = spark.range(each).select(F.concat(F.lit("example "), F.col("id").cast("string")).cast("binary").alias("x"))
    contexts = F.array(*(F.struct(F.lit(b).alias("before"), F.lit(a).alias("after"), F.lit(label).alias("label")) for b, a, label in beside))
    return rows.select(F.explode(F.array(*forms)).alias("token"), contexts.alias("contexts")).select("token", F.explode("contexts").alias("c")).select("token", "c.*")


def label_clear_cases(found: DataFrame) -> DataFrame:
    """Findings that can be judged without a model, with ``label``: 1 for known formats,
    passwords in addresses and values of a credential's name, 0 for plain numbers, paths to
    readable places, word-like identifiers and hashes beside a word that says so, all
    without such a name.  Placeholders need no model; a plain word after a colon may be
    prose.  Neither has a label."""
    token, named = F.col("token"), F.col("named") == 1
    prose = F.col("before").rlike(r":\s+$") & token.rlike("^[A-Za-z]+$")
    harmless = token.rlike(r"^[\d.\-/+=]+$") | (F.col("word_share") > 0.6) | ((F.col("hash_form") == 1) & (F.greatest("hash_before", "hash_after") == 1))
    real = (F.col("known") == 1) | (((F.col("in_address") == 1) | (named & ~prose)) & (F.col("placeholder") == 0))
    return found.withColumn("label", F.when(real, 1.0).when(~named & harmless, 0.0)).where("label IS NOT NULL")


def train(labelled: DataFrame, most_each: int = 5000, trees: int = 40, seed: int = 1) -> RandomForestClassificationModel:
    """Fit the forest on at most ``most_each`` labelled findings of each kind, those
    with the smallest hashes.  Long tokens and other values, hashes in form or not, real
    or not, are kinds of equal weight, so that rare ones count."""
    rows = labelled.select("label", *FEATURES, _is_long(F.col("token")).alias("long"), F.xxhash64("token", "before").alias("h"))
    kind = ["label", "long", "hash_form"]
    place = F.row_number().over(Window.partitionBy(*kind).orderBy("h"))
    rows = stage(rows.withColumn("place", place).where(F.col("place") <= most_each), "labelled-findings")
    sizes = rows.groupBy(*kind).agg((most_each / F.count(F.lit(1))).alias("weight"))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.join(F.broadcast(sizes), kind))
    return RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed, weightCol="weight", featureSubsetStrategy="0.5").fit(assembled)


def scan(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All candidates with ``probability`` of being a secret and ``is_secret``.

    ``labelled`` are findings (``token``, ``before``, ``after``, ``label`` 0 or 1) to learn
    from, instead of those that are clear without a model.  Placeholders have probability
    0.  Null and empty texts have no findings; a token found twice is listed twice; other
    columns are ignored."""
    words = frequent_words(docs, text_col)
    found = stage(with_features(find_candidates(docs, id_col, text_col), words), "findings")
    columns = ["token", "before", "label", *FEATURES]
    known = label_clear_cases(found) if labelled is None else with_features(labelled, words)
    examples = with_features(hash_examples(docs.sparkSession), words)
    model = train(known.select(columns).unionByName(examples.select(columns)))
    found = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found))
    probability = F.when(F.col("placeholder") == 1, 0.0).otherwise(vector_to_array("probability")[1])
    return found.select("doc_id", "before", "token", probability.alias("probability"), (probability >= threshold).alias("is_secret"))


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with every secret in their texts replaced by ``[secret]``;
    all rows and columns stay.  Long tokens go wherever they stand, other values
    only where they are assigned: a short password may be part of any word."""
    # Ids may be missing or shared; together with the text they name a row.
    rows = docs.withColumn("__key", F.xxhash64(id_col, text_col))
    secrets = scan(rows, id_col="__key", text_col=text_col).where("is_secret")
    lead = F.when(_is_long(F.col("token")), "").otherwise(F.col("before")).alias("lead")
    # A document's own secrets: no more than its text holds.
    secrets = secrets.groupBy(F.col("doc_id").alias("__key")).agg(F.collect_set(F.struct(lead, "token")).alias("__secrets"))
    whole = lambda x: F.concat(x["lead"], x["token"])
    longest_first = F.array_sort("__secrets", lambda a, b: F.length(whole(b)) - F.length(whole(a)))
    masked = F.aggregate(F.coalesce(longest_first, F.array().cast("array<struct<lead:string,token:string>>")), F.col(text_col),
                         lambda text, x: F.replace(text, whole(x), F.concat(x["lead"], F.lit(MASK))))
    return rows.join(secrets, "__key", "left").withColumn(text_col, masked).select(docs.columns)
