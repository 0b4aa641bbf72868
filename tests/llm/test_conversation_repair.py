"""Conversation repair against an exhaustive cheapest-first search. All chat turns are made up."""

import heapq
import random

import pytest

from livebeat.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, segment string, number string"


def cheapest(initials, faults):
    """Cheapest-first search over all edits; equal costs by letters."""
    waiting, seen = [(0, "", 0, repair.NOTHING)], set()
    while True:
        cost, audit, at, state = heapq.heappop(waiting)
        if at == len(initials) and state in repair.COMPLETE:
            return cost, audit
        if (at, state) in seen:
            continue
        seen.add((at, state))
        heapq.heappush(waiting, (cost + 5, audit + "I", at, repair.SPOKEN[state]))
        if at < len(initials):
            heapq.heappush(waiting, (cost + 2, audit + "D", at + 1, state))
            if faults[at] in "-t":
                extra = cost + 5 * (faults[at] == "t")
                heapq.heappush(waiting, (extra + 1, audit + "R", at + 1, repair.SPOKEN[state]))
                if initials[at] in repair.KEPT[state]:
                    heapq.heappush(waiting, (extra, audit + "K", at + 1, repair.KEPT[state][initials[at]]))


@pytest.mark.parametrize("seed", range(60))
def test_edits_equal_exhaustive_search(seed):
    source = random.Random(seed)
    initials = "".join(source.choices("sua x", [1, 5, 5, 1, 1], k=seed))
    faults = "".join(source.choices("-btd", [8, 1, 1, 1], k=seed))
    assert repair.search_edits(initials, faults, repair.NOTHING, repair.COMPLETE) == cheapest(initials, faults)


def chat():
    source = random.Random(5)
    rows = [(1, turn, source.choice(["user", "assistant", "system"]), source.choice(["Yes.", "No!", "", "Well", f"Turn {turn}."]))
            for turn in range(150)]
    rows += [(2, 0, "system", "Be kind."), (2, 1, "user", "Hi."), (2, 4, "assistant", "Hello."), (2, 4, "assistant", "Hello."),
             (3, None, None, "What?"), (3, 5, "assistant", None), (4, 1, "user", " \t"), (None, 1, "user", "Who?"),
             (None, 2, "assistant", "Me.")]
    return [(*row, "x", "y") for row in rows]


def results(frames):
    report, messages = frames
    texts = {}
    for row in messages.orderBy("segment", "place").collect():
        texts.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    return {row.conv_id: tuple(row)[1:] for row in report.collect()}, texts


def test_reports_and_messages(spark):
    report, texts = results(repair.repair_conversations(spark.createDataFrame(chat(), SCHEMA)))
    assert report[2] == (2, 0, 1, 0, 1, 2, "KKKD")
    assert texts[2] == ["system:Be kind.", "user:Hi.", "assistant:Hello."]
    assert report[3] == (0, 1, 0, 0, 1, 4, "DD") and 3 not in texts
    assert report[4] == (0, 1, 0, 0, 0, 2, "D")
    assert texts[None] == ["user:Who?", "assistant:Me."]


def test_long_conversations_do_not_depend_on_segments(spark, monkeypatch):
    rows = spark.createDataFrame(chat(), SCHEMA)
    cut = results(repair.repair_conversations(rows))
    monkeypatch.setattr(repair, "SEGMENT_MESSAGES", 10_000)
    whole = results(repair.repair_conversations(rows.coalesce(1)))
    assert cut == whole
    ordered = sorted((row for row in chat() if row[0] == 1), key=lambda row: row[1])
    seen, faults = set(), ""
    for _, _, role, text, *_ in ordered:
        faults += repair.fault(text, (role, text) in seen)
        seen.add((role, text))
    assert cut[0][1][-2:] == cheapest("".join(row[2][0] for row in ordered), faults)


def test_no_messages(spark):
    report, messages = repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == 0 and messages.count() == 0
