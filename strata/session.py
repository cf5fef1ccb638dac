"""Session-level helpers: the shared scratch folder, materialisation, a check of the session.

Intermediate results that must be computed exactly once (surrogate keys, for
instance) are written as Parquet under the folder the cluster names in
``spark.checkpoint.dir`` and read back, which cuts the lineage so a lost
executor never recomputes them differently.
"""

from __future__ import annotations

import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession

_SCRATCH_SUBDIR = "strata"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is missing: a machine-local fallback would break
    on a cluster, so the caller (or a test) must name a shared folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{_SCRATCH_SUBDIR}/{label}-{uuid.uuid4().hex}"


def is_scratch(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` lies in the scratch folder that :func:`scratch_path` hands out."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    return bool(base) and path.startswith(f"{base.rstrip('/')}/{_SCRATCH_SUBDIR}/")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    One job computes the data, so non-deterministic expressions evaluated
    inside it (row positions, sampling) are frozen for every later reader.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def warn_if_skew_handling_off(spark: SparkSession) -> None:
    """Warn when adaptive execution or its skew-join splitting is switched off.

    Large joins keyed on a hot business key (one product on a large share of
    the sales lines) rely on it to split the oversized partition.
    """
    for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled"):
        if str(spark.conf.get(key, "true")).lower() != "true":
            warnings.warn(f"{key} is off: a hot join key will be processed by a single task", stacklevel=2)
