"""Tables from the text layer of PDF files, extracted as a Spark job over many files.

``read_pdf_tables`` lists the files with Spark's ``binaryFile`` source, so each file is
one task, and runs a page extractor on the executors. The first row of every page is taken
as its header; pages are stacked by column name (a column missing from a page is null) and
rows repeating the header are dropped.

The extractor is the caller's: any function from a file's bytes to a list of pages, each a
list of rows of cell text, such as a wrapper of a PDF package installed on the executors. A
file from which it reads no table stops the job with the file's name.

This module imports nothing else from the package, so Spark can ship it to Python
workers by value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

Page = list[list[str]]


def _extract_batches(extractor: Callable[[bytes], list[Page]]):
    import pandas as pd

    def run(batches):
        for batch in batches:
            out = {"source_file": [], "page": [], "row_number": [], "cells": []}
            for path, content in zip(batch["path"], batch["content"]):
                pages = extractor(bytes(content))
                if not any(pages):
                    raise ValueError(f"no table found in {path}")
                for page_number, rows in enumerate(pages, start=1):
                    if not rows:
                        continue
                    header = rows[0]
                    for row_number, row in enumerate(rows[1:], start=1):
                        if list(row) == list(header):
                            continue
                        out["source_file"].append(path)
                        out["page"].append(page_number)
                        out["row_number"].append(row_number)
                        out["cells"].append({h: (v if v != "" else None) for h, v in zip(header, row)})
            yield pd.DataFrame(out)

    return run


def read_pdf_tables(spark, path: str, columns: Sequence[str],
                    extractor: Callable[[bytes], list[Page]]):
    """The table on every page of every PDF under ``path``, stacked by column name.

    Columns: source_file, page, row_number and the requested columns (text; null where a
    page lacks the column or the cell is empty).
    """
    import sys

    from pyspark import cloudpickle
    from pyspark.sql import functions as F

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.pdf").load(path).select("path", "content")
    cells = files.mapInPandas(_extract_batches(extractor),
                              "source_file string, page int, row_number int, cells map<string,string>")
    return cells.select("source_file", "page", "row_number",
                        *[F.col("cells").getItem(c).alias(c) for c in columns])
