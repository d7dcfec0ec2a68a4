"""End-to-end jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write output also take `out_dir`, which defaults to a new directory under the cluster's shared directory.
Merge and streaming jobs update their tables there in place. All others publish a new output version on completion.
Jobs that locate addresses, match streets or build the gazetteer take the region's `conventions`.
"""
