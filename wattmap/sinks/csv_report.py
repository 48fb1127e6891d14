"""Write a report as one named CSV file with a header."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

#: For writing and reading: texts come back as they were, with quotes, line breaks and outer spaces.
EXACT_CSV = {
    "header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_named_csv(df: DataFrame, out_dir: str, file_name: str, order_by: list[str]) -> str:
    """Write ``df`` sorted by ``order_by`` to ``<out_dir>/<file_name>``; returns the path.

    Reports are small (months x areas x classes), so one task writes the file.
    Spark writes into a staging folder of this call; the single part file is
    then renamed onto the final name, replacing an earlier file of that name
    in one atomic rename. Decimals are written as plain text.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    gw = spark.sparkContext._gateway
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path

    staging = f"{out_dir.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    cols = [df[c].cast("string").alias(c) if str(df.schema[c].dataType).startswith("Decimal") else df[c]
            for c in df.columns]
    (
        df.select(*cols)
        .repartition(1)
        .sortWithinPartitions(*order_by)
        .write.options(**EXACT_CSV)
        .csv(staging)
    )
    staging_path = Path(staging)
    fs = staging_path.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    final = Path(f"{out_dir.rstrip('/')}/{file_name}")
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), conf)
    opts = gw.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(parts[0], final, opts)
    fs.delete(staging_path, True)  # the staging folder was created by this call
    return final.toString()
