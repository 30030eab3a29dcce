"""Generic DataFrame-in / DataFrame-out operators of incremental pipelines."""
