"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from skymood.session import fresh_work_path


def written(frame: DataFrame, kind: str) -> DataFrame:
    """Write ``frame`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: later jobs reread the files, also after an executor
    is lost. The folders may be removed once the results are stored.
    """
    path = fresh_work_path(frame.sparkSession, kind)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
