"""Training texts from logged conversations.

Chat systems often log a conversation again after each turn, so that one snapshot
is the beginning of the next. A rolling hash over the turns gives every beginning
of a conversation one value. A conversation whose own value is the value of a
beginning of a longer one is dropped; what is left is rendered.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syllabus.session import checkpoint_root

#: One turn in the rendered text.
TURN = "<|{role}|>\n{text}\n<|end|>\n"
NO_ROLE = "unknown"


def format_chats(turns: DataFrame, turn_format: str = TURN) -> DataFrame:
    """Render each conversation that no other one continues: ``conv_id``, ``n_turns`` and ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are dropped.
    Turns are ordered by ``turn``; turns without a number come first, and those with
    the same number follow by role and text. A turn that is logged twice counts
    once. A null text is empty, and a null role is ``unknown``. Of equal
    conversations the one with the smallest ``conv_id`` stays. Rows without a
    ``conv_id`` belong to no conversation and are left out.
    """
    checkpoint_root(turns.sparkSession)
    fields = [F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(NO_ROLE)).alias("role"), F.coalesce("text", F.lit("")).alias("text")]
    talks = (
        turns.where(F.col("conv_id").isNotNull())
        .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.array_sort(F.array_distinct(F.collect_list(F.struct(*fields)))).alias("turns"))
    )
    hashed = talks.mapInArrow(_hash_beginnings, "conv_id long, whole binary, beginnings array<binary>").checkpoint()
    continued = hashed.select(F.explode("beginnings").alias("whole")).distinct()
    kept = hashed.groupBy("whole").agg(F.min("conv_id").alias("conv_id")).join(continued, "whole", "left_anti")
    before_role, rest = turn_format.split("{role}")
    before_text, after = rest.split("{text}")
    rendered = F.transform("turns", lambda turn: F.concat(F.lit(before_role), turn["role"], F.lit(before_text), turn["text"], F.lit(after)))
    return talks.join(kept.select("conv_id"), "conv_id").select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join(rendered, "").alias("text"))


def _hash_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of all turns, and those of every shorter beginning."""
    for batch in batches:
        wholes, beginnings = [], []
        for turns in batch["turns"]:
            value, passed = b"", []
            for turn in turns.as_py():
                role, text = turn["role"].encode(), turn["text"].encode()
                value = blake2b(value + len(role).to_bytes(8, "little") + role + text, digest_size=16).digest()
                passed.append(value)
            wholes.append(passed.pop())
            beginnings.append(passed)
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], pa.array(wholes, pa.binary()), pa.array(beginnings, pa.list_(pa.binary()))], ["conv_id", "whole", "beginnings"]
        )


def chat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged conversations as training texts, without those that a longer one repeats."""
    return format_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))
