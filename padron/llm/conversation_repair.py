"""Repair of conversations whose turns are missing, repeated, blank, broken off or out of turn.

Turns are put in order by a range shuffle, so one long conversation spreads over many
tasks. Only one letter and one number per turn are gathered per conversation to find its
cheapest edits (``turn_alignment``); texts never are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm.turn_alignment import DROP, align
from padron.session import scratch_path, share_library

SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
#: Neighbouring turns of a conversation in good order.
LEGAL = {"su", "ua", "au"}
#: Turns whose letters are gathered first; conversations gather these groups.
GROUP = 4096


def _ordered(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with ``position``, which grows along every conversation."""
    number = F.col("turn").asc_nulls_first()
    rows = turns.select(F.col(key).alias("conv"), F.col(turn).alias("turn"),
                        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    return (rows.repartitionByRange("conv", number, "role", F.substring("text", 1, 32))
            .sortWithinPartitions("conv", number, "role", "text")
            .withColumn("position", F.monotonically_increasing_id()))


def _faults(rows: DataFrame) -> DataFrame:
    """Per turn its first fault: blank, duplicate (of an earlier turn's role and text) or truncated."""
    solid = F.rtrim("text", F.lit(SPACE))
    facts = rows.select("conv", "turn", "position", "role", F.sha2("text", 256).alias("digest"),
                        (solid == "").alias("blank"), F.substring(solid, -1, 1).isin(*".!?").alias("ended"))
    same = ["conv", "role", "digest"]
    firsts = facts.where("NOT blank").groupBy(*same).agg(F.min("position").alias("first"), F.count("*").alias("n"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("position") > F.col("first"), "duplicate")
             .when(~F.col("ended"), "truncated"))
    return (facts.join(firsts.where("n > 1").drop("n"), same, "left")
            .select("conv", "turn", "position", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")))


def _aligned(turns: DataFrame) -> DataFrame:
    """Per conversation its edits; ``sources`` and ``roles`` list the repaired turns.

    An inserted turn has no source, and a turn that keeps its role no role.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"conv": batch.column("conv"), "illegal": [], "cost": [], "audit": [], "sources": [], "roles": []}
            for letters, initials, positions in zip(*(batch.column(c).to_pylist() for c in (
                    "letters", "initials", "positions"))):
                cost, audit = align(letters)
                sources, roles, left, speaker = [], [], iter(zip(positions, letters)), "a"
                for edit in audit:
                    position, letter = (None, "") if edit == "I" else next(left)
                    if edit == "D":
                        continue
                    speaker = letter.lower() if edit == "K" else "a" if speaker == "u" else "u"
                    sources.append(position)
                    roles.append(None if edit == "K" else ROLES[speaker])
                out["illegal"].append(sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])))
                for name, value in (("cost", cost), ("audit", audit), ("sources", sources), ("roles", roles)):
                    out[name].append(value)
            kinds = [batch.schema.field("conv").type, pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()),
                     pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays(
                [v if n == "conv" else pa.array(v, k) for (n, v), k in zip(out.items(), kinds)], names=list(out))

    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), DROP).when(F.col("fault") == "truncated", F.upper(known))
              .otherwise(known))

    groups = (turns.select("conv", "position", letter.alias("letters"), known.alias("initials"))
              .groupBy("conv", F.floor(F.col("position") / GROUP).alias("part"))
              .agg(F.array_sort(F.collect_list(F.struct("position", "letters", "initials"))).alias("rows"))
              .select("conv", "part", F.col("rows.position").alias("positions"),
                      F.array_join("rows.letters", "").alias("letters"),
                      F.array_join("rows.initials", "").alias("initials")))
    # A fixed number of parts, since alignment takes long for the few bytes that it reads.
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = (groups.repartition(parts, "conv").groupBy("conv")
             .agg(F.array_sort(F.collect_list(F.struct("part", "positions", "letters", "initials"))).alias("parts"))
             .select("conv", F.flatten("parts.positions").alias("positions"),
                     F.array_join("parts.letters", "").alias("letters"),
                     F.array_join("parts.initials", "").alias("initials")))
    kind = whole.schema["conv"].dataType.simpleString()
    return whole.mapInArrow(run, f"conv {kind}, illegal long, cost long, audit string, "
                                 "sources array<long>, roles array<string>")


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Report and repaired turns of every conversation.

    Turns are taken by number (nulls first), those with equal numbers by role and text. A
    turn is blank without any character but white space, else a duplicate if an earlier turn has its
    role and text, else truncated if it doesn't end in ``.``, ``!`` or ``?``. Blank and duplicate turns
    are deleted; the cheapest edits then make user and assistant alternate, after a system turn at most.
    Null roles and texts count as empty, and speakers are told by their role's first letter.

    The report has, per key, ``gaps`` (numbers missing between the first and last turn), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours out of order), ``cost`` and ``audit`` (the edits'
    initials: keep, rerole, delete, insert). The turns have the key, ``place`` (from 0), role and text.
    """
    spark = turns.sparkSession
    share_library(spark)
    folder = scratch_path(spark, "conversation_repair")
    _ordered(turns, key, turn, role, text).write.parquet(f"{folder}/turns")
    rows = spark.read.parquet(f"{folder}/turns")
    _faults(rows).write.parquet(f"{folder}/faults")
    faults = spark.read.parquet(f"{folder}/faults")
    _aligned(faults).write.parquet(f"{folder}/edits")
    edits = spark.read.parquet(f"{folder}/edits")

    span = F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")
    counts = faults.groupBy("conv").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")))
    report = counts.join(edits, "conv").select(F.col("conv").alias(key), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    made = edits.select("conv", F.posexplode(F.arrays_zip("sources", "roles")).alias("place", "made")).select(
        "conv", "place", F.col("made.sources").alias("position"), F.col("made.roles").alias("new"))
    kept = made.where("position IS NOT NULL").join(rows.select("position", "role", "text"), "position").select(
        "conv", "place", F.coalesce("new", "role").alias("role"), "text")
    inserted = made.where("position IS NULL").select("conv", "place", F.col("new").alias("role"), F.lit("").alias("text"))
    repaired = kept.union(inserted).select(F.col("conv").alias(key), "place", F.col("role").alias(role),
                                           F.col("text").alias(text))
    return report, repaired


def joined_digests(rows: DataFrame, key: str, order: str, line: str) -> DataFrame:
    """SHA-256 of every key's lines, joined by newlines in their order.

    A digest needs its lines one after the other, so a key's lines stream through one task;
    the task holds a batch of them at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, kind = None, None, None
        for batch in batches:
            kind, done = batch.schema.field("key").type, []
            for own, text in zip(batch.column("key").to_pylist(), batch.column("line").to_pylist()):
                if digest is None or own != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = own, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(text.encode())
            yield rows_of(done, kind)
        if digest is not None:
            yield rows_of([(current, digest.hexdigest())], kind)

    def rows_of(done: list, kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), pa.array([d for _, d in done], pa.string())],
                                          names=["key", "sha256"])

    lines = rows.select(F.col(key).alias("key"), F.col(order).alias("order"), F.col(line).alias("line"))
    kind = lines.schema["key"].dataType.simpleString()
    return (lines.repartition("key").sortWithinPartitions("key", "order").select("key", "line")
            .mapInArrow(run, f"key {kind}, sha256 string").withColumnRenamed("key", key))


def audit_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repair report of every ``conv_id`` in ``conversations``, with a digest of the repaired turns.

    ``repaired_sha256`` covers ``role:text`` of the repaired turns, joined by newlines.
    Conversations of which ``turns`` holds nothing have zeros, no edits and the digest of an empty string.
    """
    report, repaired = repair(turns)
    digests = joined_digests(repaired.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line")),
                             "conv_id", "place", "line").withColumnRenamed("sha256", "repaired_sha256")
    return (conversations.select("conv_id").distinct().join(report, "conv_id", "left").join(digests, "conv_id", "left")
            .fillna(0).fillna({"audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()}))
