"""Jobs over a warehouse folder: each reads the stored tables it needs from
``base`` (a folder of Parquet tables), runs its operators and returns the
result as a DataFrame.  Jobs that maintain tables write them under a fresh
folder inside the cluster's checkpoint directory and return what they wrote."""
