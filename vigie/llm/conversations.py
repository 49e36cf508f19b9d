"""Repairs the structure of chat conversations: blank, repeated and cut-off turns, and roles out of order.

A repaired conversation is an optional system turn, then pairs of a user's and an
assistant's turn.  Small facts about each turn are gathered first and give the cheapest
edits (``turn_lattice``).  Only then are the texts shuffled, once, and edited in order.

Both passes read a conversation as a stream in one task, as its order and its edits
demand.  A task keeps a few bytes for each turn of the conversation at hand, never its texts.
Turns with one number go by role, then by text.  Turns without a number come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigie.llm.turn_lattice import ASSISTANT, DELETE, FOLLOWING, INSERT, KEEP, NOTHING, ROLE_CODES, TRUNCATED, UNUSABLE, USER
from vigie.llm.turn_lattice import WHOLE, cheapest_edits, turn_code
from vigie.sources.tables import stored

SPACE = r"[\x20\x09-\x0D]"
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Role initials that may follow each other.
LEGAL = ("su", "ua", "au")
PLANS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
#: Columns that put a conversation's turns in order; the text's beginning and digest stand for the text.
ORDER = ["turn", "role", "head", "digest"]


def _ordered_turns(turns: DataFrame, more: dict[str, Column]) -> DataFrame:
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    return turns.select(
        "conv_id", "turn", role.alias("role"), F.left(text, F.lit(32)).alias("head"), F.unhex(F.sha2(text, 256)).alias("digest"),
        *[value.alias(name) for name, value in more.items()],
    )


class _Plan:
    """What is known of a conversation from its turns so far."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.codes, self.initials = conv_id, bytearray(), ""
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.first = self.last = None
        self.numbers = 0

    def add(self, turn: int | None, role: str, blank: bool, cut: bool, is_first: bool, copies: int) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1
        initial = role[:1]
        for copy in range(copies):
            state = UNUSABLE
            if blank:
                self.blank += 1
            elif copy or not is_first:
                self.duplicate += 1
            else:
                state = TRUNCATED if cut else WHOLE
                self.truncated += cut
            if self.codes:
                self.illegal += self.initials + initial not in LEGAL
            self.initials = initial
            self.codes.append(turn_code(initial, state))

    def row(self) -> tuple:
        cost, audit = cheapest_edits(bytes(self.codes))
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, audit


def _as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    A turn has one fault at most: ``blank`` (no text), else ``duplicate`` (an earlier turn of the
    conversation has its role and text), else ``truncated`` (the text ends without ``.``, ``!`` or
    ``?``).  ``illegal`` counts neighbours whose roles can't follow each other, ``gaps`` the numbers
    missing between the first and the last turn.  ``audit`` has the initials of the edits Keep,
    Rerole, Delete and Insert in order, ``cost`` their sum.  Null roles and texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    facts = {
        "blank": ~text.rlike(r"[^\x20\x09-\x0D]"),
        "cut": ~text.rlike(r"[.!?]" + SPACE + r"*\z"),
    }
    keys = ["conv_id", *ORDER]
    copies = _ordered_turns(turns, facts).groupBy(*keys, *facts).agg(F.count(F.lit(1)).alias("copies"))
    # The earliest turn of each text.  The join is by turn as well, so a frequent text is no hot key.
    earliest = F.min(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")).alias("first")
    firsts = copies.groupBy("conv_id", "role", "head", "digest").agg(earliest).select(
        *[F.col(c).alias(f"first_{c}") for c in ("conv_id", "role", "head", "digest")], F.col("first.turn").alias("first_turn")
    )
    same = [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in keys]
    flagged = copies.join(firsts, same, "left").select(
        *keys, *facts, F.col("first_digest").isNotNull().alias("is_first"), "copies"
    )
    in_order = flagged.repartition("conv_id").sortWithinPartitions(*keys)
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, schema = None, None
        for batch in batches:
            schema = _plan_schema(batch.schema.field("conv_id").type)
            done = []
            for conv_id, turn, role, blank, cut, is_first, n in _tuples(batch):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = _Plan(conv_id)
                current.add(turn, role, blank, cut, is_first, n)
            yield _as_batch(done, schema)
        if current is not None:
            yield _as_batch([current.row()], schema)

    return in_order.drop("head", "digest").mapInArrow(plan, f"conv_id {id_type}, {PLANS}")


def _plan_schema(id_type: pa.DataType) -> pa.Schema:
    numbers = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return pa.schema([("conv_id", id_type), *numbers, ("audit", pa.string())])


class _Editor:
    """Applies one conversation's edits to its turns as they come."""

    def __init__(self, conv_id: int | None, audit: str):
        self.conv_id, self.edits, self.at = conv_id, audit, 0
        self.last, self.position = NOTHING, 0

    def _emit(self, role: str, text: str, edit: str) -> tuple:
        self.position += 1
        return self.conv_id, self.position - 1, role, text, edit

    def insertions(self) -> Iterator[tuple]:
        """The turns to insert before the next given one."""
        while self.at < len(self.edits) and self.edits[self.at] == INSERT:
            self.at += 1
            self.last = FOLLOWING[self.last]
            yield self._emit(ROLE_NAMES[self.last], "", INSERT)

    def turn(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.insertions()
        edit = self.edits[self.at]
        self.at += 1
        if edit != DELETE:
            self.last = ROLE_CODES[role[0]] if edit == KEEP else FOLLOWING[self.last]
            yield self._emit(role if edit == KEEP else ROLE_NAMES[self.last], text, edit)


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id, position, role, text, edit``, position counted from 0.

    ``plans`` is the result of ``plan_repairs`` for the same turns.  Each conversation lies
    in one partition, in order.
    """
    texts = _ordered_turns(turns, {"text": F.coalesce("text", F.lit("")), "audit": F.lit(None).cast("string")})
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in texts.schema.fields[1:-1]]
    both = plans.select("conv_id", *missing, "audit").unionByName(texts)
    # A conversation's edits come before its turns.
    in_order = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        editor, schema = None, None
        for batch in batches:
            schema = pa.schema([
                batch.schema.field("conv_id"), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string()),
            ])
            done: list[tuple] = []
            for conv_id, role, text, audit in _tuples(batch):
                if audit is not None:
                    if editor is not None:
                        done += editor.insertions()
                    editor = _Editor(conv_id, audit)
                else:
                    done += editor.turn(role, text)
            yield _as_batch(done, schema)
        if editor is not None:
            yield _as_batch(list(editor.insertions()), schema)

    return in_order.select("conv_id", "role", "text", "audit").mapInArrow(
        edit, f"conv_id {id_type}, position long, role string, text string, edit string"
    )


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of the lines ``role:text`` of each conversation, as ``apply_repairs`` returns it."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha, schema = None, None, None
        for batch in batches:
            schema = pa.schema([batch.schema.field("conv_id"), ("repaired_sha256", pa.string())])
            done = []
            for conv_id, role, text in _tuples(batch):
                line = f"{role}:{text}".encode()
                if sha is not None and conv_id == current:
                    sha.update(b"\n" + line)
                    continue
                if sha is not None:
                    done.append((current, sha.hexdigest()))
                current, sha = conv_id, hashlib.sha256(line)
            yield _as_batch(done, schema)
        if sha is not None:
            yield _as_batch([(current, sha.hexdigest())], schema)

    return repaired.select("conv_id", "role", "text").mapInArrow(digest, f"conv_id {id_type}, repaired_sha256 string")


def repair_report(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """For each of the distinct ``conv_ids``, the plan of its repair and the checksum of the repaired transcript.

    A conversation without turns has zeros, no edits and the checksum of an empty text.
    """
    plans = stored(plan_repairs(turns), "conversations/plans")
    digests = transcript_digests(apply_repairs(turns, plans)).withColumnRenamed("conv_id", "digest_of")
    planned = plans.withColumnRenamed("conv_id", "plan_of")
    found = conv_ids.select("conv_id").distinct().join(planned, F.col("conv_id").eqNullSafe(F.col("plan_of")), "left")
    found = found.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_of")), "left")
    numbers = [F.coalesce(name, F.lit(0)).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    nothing = F.sha2(F.lit(""), 256)
    return found.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))
