"""Web archive packages: round trip, revisits, and directories of other ZIP writers."""

import io
import zipfile

import pyarrow as pa
import pytest

from pitwall.llm import archives


def test_round_trip(spark, tmp_path):
    rows = [(1, "http://a/", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://c/\r\nX: y", None), (4, "u", ""), (5, "ü", "größe\r\n\r\nx" * 999), (None, "n", "<p>one</p>"), (2, None, "<p>one</p>"), (6, "z", "alone")]
    pages = spark.createDataFrame([(*r, "k") for r in rows], "page_id long, url string, html string, key string").repartition(3)
    packages = archives.write_packages(pages, folder=str(tmp_path / "w"), package_bytes=400)
    got = archives.read_packages(packages, records_at_once=2).collect()
    first = {}
    for i, _, html in rows:
        if i is not None:
            first[html or ""] = min(first.get(html or "", i), i)
    want = []
    for i, _, html in rows:
        data, f = (html or "").encode(), first[html or ""]
        want.append((i, len(data), archives.payload_digest(data), "response" if i == f else "revisit", None if i == f else f))
    key = lambda r: str(r)
    assert sorted((tuple(r)[:5] for r in got), key=key) == sorted(want, key=key)
    assert {r.page_id: bytes(r.payload).decode() for r in got if r.page_id == 5} == {5: rows[4][2]}
    assert archives.read_packages(archives.write_packages(pages.limit(0))).count() == 0
    small = archives.read_packages(archives.write_packages(pages, min_revisit_bytes=5)).where("page_id = 4").first()
    assert small.record_type == "response"


@pytest.mark.parametrize("count", [3, 70_000])
def test_directory_of_other_writers(count):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.comment = b"PK made up"
        for i in range(count):
            z.writestr(f"m{i}", f"content {i}")
    file = pa.PythonFile(io.BytesIO(out.getvalue()), mode="r")
    directory = archives.ZipDirectory(file)
    at, size = directory.range_of(f"m{count - 1}")
    assert len(directory.members) == count and out.getvalue()[at:at + size] == f"content {count - 1}".encode()
