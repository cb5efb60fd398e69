"""A store of model replies, so that no prompt is paid for twice.

A reply is kept under a hash of everything that the model sees: its name, the
system message, the pre-filled answer and the user message. Equal prompts of one
run are sent once, and those that an earlier run has sent not at all. Replies are
appended in slices; a run that ends early keeps all slices before.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.inference import BackendSpec, generate
from murmur.session import stored

SLICE_PROMPTS = 1_000_000
SCHEMA = "key string, reply string"


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def with_replies(
    df: DataFrame,
    store_path: str,
    spec: BackendSpec,
    system_prompt: str,
    user_col: str,
    max_tokens: int,
    answer_prefix: str | None = None,
    slice_prompts: int = SLICE_PROMPTS,
) -> DataFrame:
    """Add ``reply`` to every row, from the store or else from the model. Rows
    with a null message get none."""
    spark = df.sparkSession
    # The length of each part keeps parts that run into each other apart.
    fixed = "".join("-" if part is None else f"{len(part)}:{part}" for part in (spec.key, str(max_tokens), system_prompt, answer_prefix))
    rows = stored(df.withColumn("key", F.sha2(F.concat(F.lit(fixed), user_col), 256)), "prompts")
    asked = rows.where("key is not null").groupBy("key").agg(F.first(user_col).alias("message"))
    known = read_store(spark, store_path)
    if known is not None:
        asked = asked.join(known, "key", "left_anti")
    asked = stored(asked, "new-prompts")
    slices = -(-asked.count() // slice_prompts)
    for number in range(slices):
        here = asked.where(F.pmod(F.xxhash64("key"), F.lit(slices)) == number)
        generate(here, spec, system_prompt, "message", ["key"], max_tokens, answer_prefix).write.mode("append").parquet(store_path)
    known = read_store(spark, store_path)
    if known is None:  # no row has a message
        return rows.drop("key").withColumn("reply", F.lit(None).cast("string"))
    return rows.join(known, "key", "left").drop("key")
