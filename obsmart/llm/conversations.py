"""Repair of conversations whose turns are lost, repeated, cut off or given to the wrong speaker.

A repaired conversation has at most one system turn, at its start, and then user
and assistant turns in alternation, ending with the assistant; or no turns. Its
edits are the cheapest ones, and among those the ones whose initials come first
in the alphabet: Delete, Insert, Keep, Rerole.

What the edits are depends only on each turn's role and fault, one letter of the
conversation's signature. Signatures with a common ending share the nodes of an
acyclic word graph, which is built from the end: a node stands for an ending, and
knows for each state of the grammar what the ending costs and which edit starts
its best repair. Signatures are sorted from their ends, so every node is worked
out once for all conversations of a task, and only the nodes of one signature are
held at a time.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsmart.llm.text_features import in_slices
from obsmart.session import materialize

#: Initials of the roles that the grammar knows; any other role is the last one.
ROLES = "sua-"
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
#: A turn's letter in the signature of its conversation has its role and its fault.
LETTERS = "ABCDEFGHIJKLMNOP"
ROLE_OF = {ord(x): ROLES[i % len(ROLES)] for i, x in enumerate(LETTERS)}
FAULT_OF = {x: i // len(ROLES) for i, x in enumerate(LETTERS)}
#: Costs of the edits, and of a truncated turn that stays.
INSERT, REROLE, DELETE, LEFT_TRUNCATED = 3, 3, 4, 3
#: The states of the grammar: the initial of the last turn, empty at the start.
#: Each has the state that follows for the next turn's initial.
GRAMMAR = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
#: What an inserted or a reassigned turn is in each state.
SPEAKER = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
COMPLETE = ("", "a")
#: Pairs of initials that may follow each other.
LEGAL = {"su", "ua", "au"}
BLANKS = " \t\n\x0b\x0c\r"


class Step(NamedTuple):
    """The best repair of an ending from one state: its cost, first edit, and what comes after that."""

    cost: float
    edit: str
    node: int
    state: str


Node = dict[str, Step]


def last_node() -> Node:
    """The node of the empty ending: missing turns are inserted."""
    return _with_inserts({state: Step(0 if state in COMPLETE else math.inf, "", 0, state) for state in GRAMMAR}, 0)


def node_before(letter: str, after: Node, depth: int) -> Node:
    """The node of an ending of ``depth`` turns that starts with ``letter``; ``after`` is the rest's."""
    role, fault = ROLE_OF[ord(letter)], FAULT_OF[letter]
    steps = {}
    for state, following in GRAMMAR.items():
        options = [Step(DELETE + after[state].cost, "D", depth - 1, state)]
        if fault in (FINE, TRUNCATED):
            stays = LEFT_TRUNCATED if fault == TRUNCATED else 0
            if role in following:
                options.append(Step(stays + after[following[role]].cost, "K", depth - 1, following[role]))
            speaker = SPEAKER[state]
            if speaker != role:
                options.append(Step(stays + REROLE + after[speaker].cost, "R", depth - 1, speaker))
        steps[state] = min(options)
    return _with_inserts(steps, depth)


def _with_inserts(steps: Node, depth: int) -> Node:
    """``steps`` with an inserted turn first where that is better; two of them may follow each other."""
    for _ in range(2):
        steps = {
            state: min(step, Step(INSERT + steps[SPEAKER[state]].cost, "I", depth, SPEAKER[state]))
            for state, step in steps.items()
        }
    return steps


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's signature and number of missing turns; its turns come together and in order."""
    turns = (
        row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conversation", "turn", "letter")), strict=True)
    )

    def conversations() -> Iterator[tuple]:
        for conversation, rows in groupby(turns, key=itemgetter(0)):
            letters, known, low, high = bytearray(), 0, None, None
            for _, turn, letter in rows:
                letters += letter.encode()
                if turn is not None and turn != high:
                    low, high, known = turn if low is None else low, turn, known + 1
            yield conversation, high - low + 1 - known if known else 0, letters.decode()

    for some in batched(conversations(), 1024):
        yield _batch(some, _SIGNATURES)


def _audits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The faults, cost and edits of each conversation; signatures come sorted from their ends."""
    path, nodes = "", [last_node()]
    for batch in batches:
        found = []
        for conversation, gaps, signature in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            ending = signature[::-1]
            shared = len(os.path.commonprefix([path, ending]))
            del nodes[shared + 1 :]
            for letter in ending[shared:]:
                nodes.append(node_before(letter, nodes[-1], len(nodes)))
            path = ending
            step = nodes[-1][""]
            cost, edits = step.cost, []
            while step.edit:
                edits.append(step.edit)
                step = nodes[step.node][step.state]
            faults = [sum(signature.count(x) for x in LETTERS if FAULT_OF[x] == f) for f in (BLANK, DUPLICATE, TRUNCATED)]
            roles = signature.translate(ROLE_OF)
            illegal = sum(a + b not in LEGAL for a, b in zip(roles, roles[1:], strict=False))
            found.append((conversation, gaps, *faults, illegal, cost, "".join(edits)))
        yield _batch(found, _REPORTS)


def _edited(rows: Iterable[dict]) -> Iterator[tuple]:
    """The turns that are left, in order. A conversation starts with a row of its audit."""
    audit, at, state = "", 0, ""
    for row in rows:
        if row["audit"] is not None:
            audit, at, state = row["audit"], 0, ""
        else:
            edit, at = audit[at], at + 1
            if edit != "D":
                state = SPEAKER[state] if edit == "R" else row["role"][0]
                role = NAMES[state] if edit == "R" else row["role"]
                yield row["conversation"], row["turn"], role, row["text"], edit
        while audit[at : at + 1] == "I":
            state, at = SPEAKER[state], at + 1
            yield row["conversation"], None, NAMES[state], "", "I"


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns; the last one of a conversation has the digest of them all."""
    rows = (row for batch in in_slices(batches) for row in batch.to_pylist())

    def turns() -> Iterator[tuple]:
        for _, conversation in groupby(_edited(rows), key=itemgetter(0)):
            digest, held = hashlib.sha256(), None
            for place, (name, turn, role, text, edit) in enumerate(conversation):
                if held:
                    yield (*held, None)
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
                held = name, place, turn, role, text, edit
            yield (*held, digest.hexdigest())

    for some in batched(turns(), 256):
        yield _batch(some, _TURNS)


_SIGNATURES = pa.schema({"conversation": pa.string(), "gaps": pa.int64(), "signature": pa.string()})
_REPORTS = pa.schema(
    {"conversation": pa.string()}
    | dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), pa.int64())
    | {"audit": pa.string()}
)
_TURNS = pa.schema(
    {"conversation": pa.string(), "place": pa.int64(), "turn": pa.int64()}
    | dict.fromkeys(("role", "text", "edit", "transcript_sha256"), pa.string())
)


def _batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


#: Order of a conversation's turns; those of one number go by role, then by the text's digest.
ORDER = ["conversation", "turn", "role", "digest"]


def _fields(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'bigint' if f.type == pa.int64() else 'string'}" for f in schema)


def _turns(turns: DataFrame, conversation_column: str) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return turns.select(
        F.col(conversation_column).cast("string").alias("conversation"),
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"),
        F.sha2(text, 256).alias("digest"),
    )


def diagnose(turns: DataFrame, conversation_column: str = "conv_id") -> DataFrame:
    """A row per conversation: missing turns (``gaps``), turns by their first fault
    (``blank``, ``duplicate``, ``truncated``), ``illegal`` neighbours, and the
    ``cost`` and ``audit`` of the cheapest repair, an initial per edit.

    ``turns`` has the columns ``turn``, ``role`` and ``text``; others are not
    read. A null role or text is empty. Turns without a number come first and
    are no gap; turns of one number go by role, then by the text's digest.
    Turns without a conversation are one of their own. An empty table stays empty.
    """
    same_before = Window.partitionBy("conversation", "role", "digest").orderBy("turn")
    fault = (
        F.when(F.col("last_sign") == "", BLANK)
        .when(F.col("seen") > 1, DUPLICATE)
        .when(~F.col("last_sign").isin(".", "!", "?"), TRUNCATED)
        .otherwise(FINE)
    )
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin(*ROLES[:-1]), F.instr(F.lit(ROLES), initial)).otherwise(len(ROLES))
    signatures = materialize(
        _turns(turns, conversation_column)
        .withColumn("last_sign", F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)))
        .drop("text")
        .repartition("conversation")
        .withColumn("seen", F.row_number().over(same_before))
        .withColumn("letter", F.substring(F.lit(LETTERS), role + len(ROLES) * fault, F.lit(1)))
        .sortWithinPartitions(*ORDER)
        .select("conversation", "turn", "letter")
        .mapInArrow(_signatures, _fields(_SIGNATURES)),
        name="signatures",
    )
    # Conversations with one signature are neighbours, but need not share a task.
    from_end = [F.reverse("signature"), "conversation"]
    return (
        signatures.repartitionByRange(*from_end)
        .sortWithinPartitions(*from_end)
        .mapInArrow(_audits, _fields(_REPORTS))
        .withColumnRenamed("conversation", conversation_column)
        .withColumn(conversation_column, F.col(conversation_column).cast(turns.schema[conversation_column].dataType))
    )


def repair(turns: DataFrame, reports: DataFrame, conversation_column: str = "conv_id") -> DataFrame:
    """The repaired conversations, a row per turn: ``place`` from 0, the ``turn`` it had,
    ``role``, ``text`` and the ``edit``'s initial.

    ``reports`` comes from ``diagnose``. The last turn of a conversation also has
    ``transcript_sha256``, the digest of its turns as ``role:text`` lines. A
    conversation that loses all its turns has no row.
    """
    audits = reports.select(F.col(conversation_column).cast("string").alias("conversation"), "audit")
    return (
        _turns(turns, conversation_column)
        .unionByName(audits, allowMissingColumns=True)
        .repartition("conversation")
        .sortWithinPartitions("conversation", F.desc_nulls_last("audit"), *ORDER[1:])
        .drop("digest")
        .mapInArrow(_repaired, _fields(_TURNS))
        .withColumnRenamed("conversation", conversation_column)
        .withColumn(conversation_column, F.col(conversation_column).cast(turns.schema[conversation_column].dataType))
    )
