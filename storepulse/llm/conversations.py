"""Repair of conversations whose turns are damaged or out of order.

A conversation may open with a system turn; then user and assistant take turns, and the
assistant has the last word. The cheapest edits that make it so are found from narrow
rows without texts. The texts are then read once in order and edited on the way, so
that no conversation has to fit in memory with them, however long it is.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.storage import stored

#: What each edit costs: a turn is kept, given another role or deleted, or an empty one is put in.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a truncated turn costs that isn't deleted.
TRUNCATED = 5
#: Conversations of so few turns share their solutions.
SHORT = 24

#: How far a repaired conversation has come: nothing yet, or the role of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
#: Who speaks next, and the turns that can be kept there.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

BLANK_TEXT = r"\A[\x20\x09-\x0D]*\z"
ENDED_TEXT = r"[.!?][\x20\x09-\x0D]*\z"

REPORT_SCHEMA = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def choices(turn: str, state: int) -> list[tuple[str, int, int]]:
    """The edits that a turn allows in a state, with their cost and next state, in ASCII order.

    A turn is the initial of its role, in upper case if it is truncated, or `-` if it must go.
    """
    found = [(DELETE, COST[DELETE], state)]
    if turn != "-":
        extra = TRUNCATED if turn.isupper() else 0
        kept = KEPT.get((state, turn.lower()))
        if kept is not None:
            found.append((KEEP, COST[KEEP] + extra, kept))
        found.append((REROLE, COST[REROLE] + extra, NEXT[state]))
    return found


CHOICES = {(turn, state): choices(turn, state) for turn in "-suaoSUAO" for state in NEXT}


def suffix_bounds(turns: str) -> list[list[int]]:
    """For each turn and state the least that the edits from there on cost."""
    beyond = 1 << 60
    after = [0 if state in COMPLETE else beyond for state in NEXT]
    bounds = []
    for turn in [None, *reversed(turns)]:
        if turn:
            after = [min(cost + after[to] for _, cost, to in CHOICES[turn, state]) for state in NEXT]
        for _ in range(2):  # more than two turns put in together never help
            after = [min(after[state], COST[INSERT] + after[NEXT[state]]) for state in NEXT]
        bounds.append(after)
    return bounds[::-1]


def search(turns: str) -> tuple[int, str]:
    """The cost and the edits of the cheapest repair; of equally cheap ones the first in ASCII order.

    Depth-first branch and bound with its own stack. Branches are tried in ASCII order, so
    of two equally cheap ways to a turn and state the first one dominates. A branch is left
    where its cost and the bound of what follows exceed the least cost possible, or don't
    beat the best repair so far. The bounds are tight: a search takes time in
    proportion to the turns.
    """
    bounds = suffix_bounds(turns)
    least, best, best_cost = bounds[0][START], None, None
    stack, dominated = [(0, START, 0, None)], set()
    while stack:
        at, state, cost, edits = stack.pop()
        if (at, state) in dominated or best_cost is not None and cost + bounds[at][state] >= best_cost:
            continue
        dominated.add((at, state))
        if at == len(turns) and state in COMPLETE:
            best, best_cost = edits, cost
            continue
        branches = [(edit, added, at + 1, to) for edit, added, to in CHOICES[turns[at], state]] if at < len(turns) else []
        branches.append((INSERT, COST[INSERT], at, NEXT[state]))
        for edit, added, further, to in sorted(branches, reverse=True):
            if cost + added + bounds[further][to] <= least:
                stack.append((further, to, cost + added, (edits, edit)))
    letters = []
    while best:
        best, letter = best
        letters.append(letter)
    return best_cost, "".join(reversed(letters))


@functools.lru_cache(maxsize=100_000)
def short_search(turns: str) -> tuple[int, str]:
    return search(turns)


def id_schema(frame: DataFrame) -> str:
    return f"conv_id {frame.schema['conv_id'].dataType.simpleString()}"


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns with NULL roles and texts as one space, and a digest that orders those of one number."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("digest"))


def repair_reports(turns: DataFrame) -> DataFrame:
    """For each conversation its faults and the cheapest edits that repair it.

    The turns are taken by number, NULL first, then by role. The first fault of each turn
    counts: `blank`, `duplicate` (role and text came before) or `truncated` (the last
    character isn't a full stop, exclamation or question mark). `gaps` are missing numbers
    and `illegal` neighbours whose roles don't follow each other. `audit` has the initial of
    each edit in order: Keep, Rerole, Delete or Insert.
    """
    fault = F.when(F.col("text").rlike(BLANK_TEXT), "blank").when(~F.col("text").rlike(ENDED_TEXT), "truncated")
    narrow = ordered_turns(turns).select("conv_id", "turn", "role", "digest", fault.alias("fault"))
    # Where one text is repeated very often, its first turn is found before the shuffle.
    same = ["conv_id", "role", "digest"]
    counted = narrow.groupBy(*same, "turn").agg(F.first("fault").alias("fault"), F.count(F.lit(1)).alias("times"))
    earliest = F.min(F.struct(F.col("turn").isNotNull(), "turn")).getField("turn")
    first = counted.groupBy(*same).agg(earliest.alias("first")).select(*(F.col(c).alias(f"of_{c}") for c in same), "first")
    marked = counted.join(first, reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in same)))
    marked = marked.withColumn("is_first", F.col("turn").eqNullSafe(F.col("first")))
    in_order = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, opened = None, False
        rows: list[tuple] = []

        def close() -> None:
            audited = "".join(letters)
            cost, audit = (short_search if len(audited) <= SHORT else search)(audited)
            gaps = last - low + 1 - numbers if numbers else 0
            rows.append((open_id, gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit))

        def flushed() -> Iterator[pa.RecordBatch]:
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [kind, *[pa.int64()] * 6, pa.string()])], names)
                rows.clear()

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "fault", "times", "is_first")]
            for conv_id, turn, role, fault, times, is_first in zip(*columns):
                if not opened or conv_id != open_id:
                    if opened:
                        close()
                    open_id, opened, letters, before = conv_id, True, [], None
                    low = last = None
                    numbers = illegal = 0
                    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
                if turn is not None and turn != last:
                    low, last, numbers = turn if low is None else low, turn, numbers + 1
                initial = role[:1]
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                illegal += (times - 1) * (initial + initial not in ("su", "ua", "au"))
                before = initial
                letter = initial if initial in ("s", "u", "a") else "o"
                if fault == "blank":
                    counts["blank"] += times
                    letters.append("-" * times)
                    continue
                repeats = times - is_first
                counts["duplicate"] += repeats
                if is_first:
                    counts["truncated"] += fault == "truncated"
                    letters.append(letter.upper() if fault == "truncated" else letter)
                letters.append("-" * repeats)
            yield from flushed()
        if opened:
            close()
        yield from flushed()

    names = ["conv_id", *(part.split()[0] for part in REPORT_SCHEMA.split(", "))]
    return in_order.mapInArrow(report, f"{id_schema(turns)}, {REPORT_SCHEMA}")


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns (conv_id, place, role, text) of all conversations after their reports' edits.

    Each conversation lies in one partition, in order, behind the row that brings its edits.
    """
    texts = ordered_turns(turns).withColumn("audit", F.lit(None).cast("string"))
    edits = reports.select("conv_id", "audit")
    both = edits.unionByName(texts, allowMissingColumns=True).withColumn("is_turn", F.col("audit").isNull())
    in_order = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "digest")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, audit, at, state, place = None, "", 0, START, 0
        for batch in batches:
            rows = []

            def put(role: str, text: str) -> None:
                nonlocal place
                rows.append((open_id, place, role, text))
                place += 1

            def put_in() -> None:
                """Insert turns up to the next edit of a turn that was there."""
                nonlocal at, state
                while audit[at : at + 1] == INSERT:
                    at, state = at + 1, NEXT[state]
                    put(ROLES[state], "")

            columns = [batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit")]
            for conv_id, role, text, brought in zip(*columns):
                if brought is not None:
                    open_id, audit, at, state, place = conv_id, brought, 0, START, 0
                else:
                    made = audit[at]
                    at += 1
                    if made == KEEP:
                        state = KEPT[state, role[:1]]
                        put(role, text)
                    elif made == REROLE:
                        state = NEXT[state]
                        put(ROLES[state], text)
                put_in()
            if rows:
                types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["conv_id", "place", "role", "text"])

    return in_order.select("conv_id", "role", "text", "audit").mapInArrow(edit, f"{id_schema(turns)}, place long, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation of `repaired_turns`, written as role:text on lines."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id = running = None
        found = []
        for batch in batches:
            for conv_id, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    if running:
                        found.append((open_id, running.hexdigest()))
                    open_id, running = conv_id, hashlib.sha256()
                running.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            kind = batch.schema.field("conv_id").type
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], kind), pa.array([d for _, d in found])], ["conv_id", "repaired_sha256"])
                found = []
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([open_id], kind), pa.array([running.hexdigest()])], ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(digest, f"{id_schema(repaired)}, repaired_sha256 string")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The reports and the repaired turns of all conversations of (conv_id, turn, role, text).

    NULL roles and texts count as one space, so such turns are blank or need a role. A NULL
    conv_id is a conversation of its own. Other columns are left out; no turns give no reports.
    """
    reports = stored(repair_reports(turns), "repair-reports")
    return reports, repaired_turns(turns, reports)


def repair_summary(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of each of the `conversations` with the digest of its repaired turns; one
    without turns has no faults and nothing to repair."""
    reports, repaired = repair(turns)
    whole = conversations.select("conv_id").distinct()
    for part in (reports, digests(repaired)):
        whole = whole.join(part.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    numbers = [part.split()[0] for part in REPORT_SCHEMA.split(", ") if part.endswith("long")]
    return whole.fillna(0, numbers).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
