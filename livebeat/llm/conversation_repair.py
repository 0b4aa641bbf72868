"""Repair the structure of damaged conversations with the cheapest edits.

A repaired conversation is empty, or has an optional system message and then
pairs of a user and an assistant message. Iterative-deepening A* looks for the
edits: a depth-first search tries them in alphabetical order below a cost bound,
remembers states that failed, and starts again with the next higher bound until
a path is accepted. The first such path is the cheapest, and of equally cheap
ones the first in alphabetical order.

Conversations are sorted over all tasks and searched in short segments. A
segment whose conversation begins or goes on elsewhere is searched for each
state it may begin and end in; what these searches found is then joined up. So
a conversation of any length is shared by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched, chain, groupby, pairwise, product

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livebeat.session import stored

SEGMENT_MESSAGES = 32
SEGMENT_CHARS = 1 << 20
# Rows that a task passes back to Spark at once.
SEGMENTS_AT_ONCE = 32
PLANS_AT_ONCE = 1024
BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"

# What has been said so far: nothing, a system, a user or an assistant message.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
COMPLETE = (NOTHING, ASSISTANT)
# Per state, the roles (by initial) that may speak next, and the states they lead to.
KEPT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
# The state after the one message by a user or assistant that may come next.
SPOKEN = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
RULED_PAIRS = {"su", "ua", "au"}

DELETE, INSERT, RENAME, TRUNCATED = 2, 5, 1, 5

SEGMENT_SCHEMA = """conv_id long, segment long, initials string, faults string, turns array<long>,
    found array<struct<first: int, last: int, cost: long, audit: string>>,
    messages array<struct<role: string, text: string>>"""
PLAN_SCHEMA = """segment long, state int, edits string, report struct<conv_id: long, gaps: long, blank: long,
    duplicate: long, truncated: long, illegal: long, cost: long, audit: string>"""


def fault(text: str, repeated: bool) -> str:
    """A message's first fault: b(lank), d(uplicate), t(runcated), or - for none."""
    text = text.rstrip(BLANKS)
    return "b" if not text else "d" if repeated else "-" if text[-1] in SENTENCE_ENDS else "t"


def search_edits(initials: str, faults: str, state: int, goals: tuple[int, ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that lead from a state to one of the goals.

    D(elete), I(nsert), K(eep) and R(ename the role) handle the messages in turn.
    """
    count = len(initials)
    # A bound from below on what the messages from each place on cost.
    least = [0] * (count + 1)
    for at in reversed(range(count)):
        least[at] = least[at + 1] + (DELETE if faults[at] != "-" else 0 if initials[at] in "sua" else RENAME)

    def edits(at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        if at < count:
            yield "D", DELETE, at + 1, state
        yield "I", INSERT, at, SPOKEN[state]
        if at < count and faults[at] in "-t":
            extra = TRUNCATED if faults[at] == "t" else 0
            if initials[at] in KEPT[state]:
                yield "K", extra, at + 1, KEPT[state][initials[at]]
            yield "R", extra + RENAME, at + 1, SPOKEN[state]

    bound = least[0]
    while True:
        failed: dict[tuple[int, int], int] = {}
        missing = []

        def path(at: int, state: int, left: int) -> str | None:
            if at == count and state in goals:
                return ""
            if failed.get((at, state), -1) >= left:
                return None
            for letter, cost, next_at, next_state in edits(at, state):
                over = cost + least[next_at] - left
                if over > 0:
                    missing.append(over)
                elif (rest := path(next_at, next_state, left - cost)) is not None:
                    return letter + rest
            failed[at, state] = left
            return None

        found = path(0, state, bound)
        if found is not None:
            return bound, found
        bound += min(missing)


def reachable(initials: str, faults: str, state: int, goal: int) -> bool:
    """Whether any edits lead from a state to a goal; only a kept message gives a system message."""
    if goal == NOTHING:
        return state == NOTHING
    if goal == SYSTEM:
        return state == SYSTEM or state == NOTHING and any(
            initial == "s" and kind in "-t" for initial, kind in zip(initials, faults))
    return True


@dataclass
class Segment:
    """Consecutive messages of one conversation, in the order of their turns."""
    conv_id: int | None
    opens: bool
    closes: bool = False
    chars: int = 0
    rows: list[dict] = field(default_factory=list)

    def row(self, number: int) -> dict:
        initials = "".join(row["role"][:1] or " " for row in self.rows)
        faults = "".join(fault(row["text"], row["repeated"]) for row in self.rows)
        found = []
        for first in [NOTHING] if self.opens else STATES:
            if self.closes:
                cost, audit = search_edits(initials, faults, first, COMPLETE)
                found.append({"first": first, "last": ASSISTANT, "cost": cost, "audit": audit})
                continue
            for last in STATES:
                if reachable(initials, faults, first, last):
                    cost, audit = search_edits(initials, faults, first, (last,))
                    found.append({"first": first, "last": last, "cost": cost, "audit": audit})
        return {"conv_id": self.conv_id, "segment": number, "initials": initials, "faults": faults,
                "turns": [row["turn"] for row in self.rows], "found": found,
                "messages": [{"role": row["role"], "text": row["text"]} for row in self.rows]}


def cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
    """Segments of sorted messages. Only a conversation seen from its first to its last
    message is known to open and close here; the first and last of a task may go on elsewhere."""
    current = None
    for row in (row for batch in batches for row in batch.to_pylist()):
        if current is None:
            current = Segment(row["conv_id"], opens=False)
        elif row["conv_id"] != current.conv_id:
            current.closes = True
            yield current
            current = Segment(row["conv_id"], opens=True)
        elif len(current.rows) == SEGMENT_MESSAGES or current.chars > SEGMENT_CHARS:
            yield current
            current = Segment(row["conv_id"], opens=False)
        current.rows.append(row)
        current.chars += len(row["text"])
    if current:
        yield current


def search_segments(messages: DataFrame) -> DataFrame:
    """Sort messages by conversation and turn over all tasks, and search each segment."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 33
        rows = (segment.row(base + number) for number, segment in enumerate(cut_segments(batches)))
        for some in batched(rows, SEGMENTS_AT_ONCE):
            yield pa.RecordBatch.from_pylist(list(some), schema)

    found = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
    schema = pa.schema([
        ("conv_id", pa.int64()), ("segment", pa.int64()), ("initials", pa.string()), ("faults", pa.string()),
        ("turns", pa.list_(pa.int64())), ("found", pa.list_(found)),
        ("messages", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    # Texts themselves would make heavy sort keys: their beginning and hash keep copies together.
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", F.substring("text", 1, 50), F.xxhash64("text"), "number"]
    return (messages.repartitionByRange(*order).sortWithinPartitions(*order)
            .select("conv_id", "turn", "role", "text", "repeated").mapInArrow(run, SEGMENT_SCHEMA))


def join_up(tables: list[dict[tuple[int, int], tuple[int, str]]]) -> dict[tuple[int, int], tuple[int, str]]:
    """Best edits over consecutive segments, from those of each, joined in pairs."""
    while len(tables) > 1:
        joined = []
        for left, right in zip(tables[::2], tables[1::2]):
            best: dict[tuple[int, int], tuple[int, str]] = {}
            for ((first, middle), (cost, audit)), ((start, last), (more, rest)) in product(left.items(), right.items()):
                if middle == start:
                    both = cost + more, audit + rest
                    best[first, last] = min(best.get((first, last), both), both)
            joined.append(best)
        tables = joined + tables[len(joined) * 2:]
    return tables[0]


def apply_edits(messages: list[dict], edits: str, state: int) -> tuple[list[dict], int]:
    """Messages that the edits leave, and the state after them."""
    left, waiting = [], iter(messages)
    for letter in edits:
        message = {"role": "", "text": ""} if letter == "I" else next(waiting)
        if letter == "D":
            continue
        state = KEPT[state][message["role"][:1]] if letter == "K" else SPOKEN[state]
        left.append(message if letter == "K" else {"role": ROLES[state], "text": message["text"]})
    return left, state


def share_edits(audit: str, segments: list[dict]) -> Iterator[tuple[int, int, str]]:
    """Cut a conversation's edits into those of each segment, with the state each begins in."""
    state, start = NOTHING, 0
    for segment in segments:
        end, open_messages = start, len(segment["initials"])
        while open_messages:
            open_messages -= audit[end] != "I"
            end += 1
        if segment is segments[-1]:
            end = len(audit)
        yield segment["segment"], state, audit[start:end]
        _, state = apply_edits([{"role": initial, "text": ""} for initial in segment["initials"]], audit[start:end], state)
        start = end


def plan_conversation(segments: list[dict]) -> Iterator[dict]:
    """The edits of each segment of a conversation; the first also carries the report."""
    tables = [{(one["first"], one["last"]): (one["cost"], one["audit"]) for one in segment["found"]}
              for segment in segments]
    cost, audit = min(found for (first, last), found in join_up(tables).items() if first == NOTHING and last in COMPLETE)
    initials, faults = ("".join(segment[name] for segment in segments) for name in ("initials", "faults"))
    turns = {turn for segment in segments for turn in segment["turns"]} - {None}
    report = {"conv_id": segments[0]["conv_id"], "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
              "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
              "illegal": sum(a + b not in RULED_PAIRS for a, b in pairwise(initials)), "cost": cost, "audit": audit}
    for number, state, edits in share_edits(audit, segments):
        yield {"segment": number, "state": state, "edits": edits, "report": report}
        report = None


def plan_edits(segments: DataFrame) -> DataFrame:
    """Choose the edits of every conversation from what its segments found; no texts are read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        conversations = groupby(rows, key=lambda row: row["conv_id"])
        plans = chain.from_iterable(plan_conversation(list(segments)) for _, segments in conversations)
        for some in batched(plans, PLANS_AT_ONCE):
            yield pa.RecordBatch.from_pylist(list(some), schema)

    numbers = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    report = pa.struct([*((name, pa.int64()) for name in numbers), ("audit", pa.string())])
    schema = pa.schema([("segment", pa.int64()), ("state", pa.int32()), ("edits", pa.string()), ("report", report)])
    return (segments.select("conv_id", "segment", "initials", "faults", "turns", "found").repartition("conv_id")
            .sortWithinPartitions("conv_id", "segment").mapInArrow(run, PLAN_SCHEMA))


def edit_messages(segments: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired messages (conv_id, segment, place, role, text)."""
    @F.arrow_udf("array<struct<role: string, text: string>>")
    def edited(messages: pa.Array, edits: pa.Array, states: pa.Array) -> pa.Array:
        return pa.array([apply_edits(*row)[0] for row in zip(messages.to_pylist(), edits.to_pylist(), states.to_pylist())],
                        pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    return (segments.select("conv_id", "segment", "messages").join(plan.select("segment", "state", "edits"), "segment")
            .select("conv_id", "segment", F.posexplode(edited("messages", "edits", "state")).alias("place", "message"))
            .select("conv_id", "segment", "place", "message.*"))


def repair_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find faults in conversations and repair them.

    ``messages`` has conv_id, turn, role and text. Messages count in the order of
    their turns, null turns first; those of one turn go by role and text. A null role
    or text counts as one blank, and a blank message is never kept. Repeated rows are
    duplicates: only the first may stay. Rows without a conv_id form a conversation.
    Other columns are ignored, and an empty table gives empty results.

    Returns a report, one row per conversation: missing turn numbers (gaps), blank,
    duplicate and truncated messages, illegal neighbours, the cost of the cheapest
    edits and their letters (audit); and the repaired messages, ordered by segment
    and place within a conversation.
    """
    filled = stored(messages.select(
        "conv_id", F.col("turn").cast("long"), *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")),
        F.monotonically_increasing_id().alias("number")), "messages")
    # The first message of each text that a conversation repeats; a null turn sorts first.
    turn = F.struct(F.col("turn").isNotNull(), "turn", "number")
    same = [F.coalesce("conv_id", F.lit(0)), F.col("conv_id").isNull(), F.col("role"), F.sha2("text", 256)]
    keys = ["same_id", "no_id", "role", "digest"]
    keyed = [column.alias(name) for column, name in zip(same, keys)]
    firsts = (filled.select(*keyed, turn.alias("at")).groupBy(*keys).agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .where(F.col("n") > 1).drop("n"))
    marked = (filled.select("*", *keyed[:2], keyed[3]).join(firsts, keys, "left")
              .withColumn("repeated", F.coalesce(turn > F.col("first"), F.lit(False))))
    segments = stored(search_segments(marked), "conversation-segments")
    plan = stored(plan_edits(segments), "conversation-edits")
    return plan.where(F.col("report").isNotNull()).select("report.*"), edit_messages(segments, plan)
