"""Conversation repair against all possible edits. The turns are made up for the test."""

import hashlib
import random
import re

from storepulse.llm.conversations import CHOICES, repair, repair_summary, search

SCHEMA = "conv_id long, turn long, role string, text string, cost int"
COST = {"K": 0, "R": 1, "D": 2, "I": 5}


def all_repairs(turns, most, roles="", cost=0, audit=""):
    """Every edit sequence up to a cost, as (cost, audit), tried without any bound or order."""
    if cost > most:
        return
    if not turns and re.fullmatch("(s?(ua)+)?", roles):
        yield cost, audit
    for added in "ua":
        yield from all_repairs(turns, most, roles + added, cost + 5, audit + "I")
    if turns:
        turn, rest = turns[0], turns[1:]
        yield from all_repairs(rest, most, roles, cost + 2, audit + "D")
        if turn != "-":
            extra = 5 if turn.isupper() else 0
            yield from all_repairs(rest, most, roles + turn.lower(), cost + extra, audit + "K")
            for role in "ua":
                yield from all_repairs(rest, most, roles + role, cost + 1 + extra, audit + "R")


def test_search_finds_the_first_of_the_cheapest():
    rng = random.Random(3)
    letters = sorted({turn for turn, _ in CHOICES})
    for _ in range(150):
        turns = "".join(rng.choice(letters + ["u", "a"] * 3) for _ in range(rng.randint(0, 5)))
        assert search(turns) == min(all_repairs(turns, 2 * len(turns))), turns


def test_a_very_long_conversation():
    # Each part can be repaired alone, as it ends complete, so the whole costs as much.
    turns = "uauaau-uaAu"
    alone, _ = search(turns)
    cost, audit = search(turns * 20_000)
    assert len(audit.replace("I", "")) == len(turns) * 20_000
    assert cost <= alone * 20_000
    assert cost == sum(COST[edit] for edit in audit) + 5 * sum(
        turn.isupper() and edit != "D" for turn, edit in zip(turns * 20_000, audit.replace("I", ""))
    )


def plainly(rows):
    """The report of one conversation, its edits chosen by `search`, written turn by turn."""
    filled = [(t, r if r is not None else " ", x if x is not None else " ") for _, t, r, x, _ in rows]
    filled.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).digest()))
    seen, letters, counts = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in filled:
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        letters += {"blank": "-", "duplicate": "-", "truncated": letter.upper(), None: letter}[fault]
        if fault:
            counts[fault] += 1
    numbers = {t for t, *_ in filled if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(filled, filled[1:]))
    cost, audit = search(letters)
    lines, left = [], iter(filled)
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (None, None, "")
        if edit in "IR":
            role = "assistant" if lines and lines[-1].startswith("u") else "user"
        if edit != "D":
            lines.append(f"{role}:{text}")
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *counts.values(), illegal, cost, audit, digest


def test_reports_and_repaired_turns(spark):
    rng = random.Random(8)
    texts = ["Hello.", "Hello.", "Why?", "cut off", "", None, " \n", "Yes! ", "é.", "a.b"]
    rows = [
        (conv, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts), 7)
        for conv in [None, *range(60)] for _ in range(rng.randint(1, 9))
    ]
    rows += [(70, i, "user" if i % 2 == 0 else "assistant", f"turn {i}.", 7) for i in range(25_000)] + [(71, 1, "user", "Same.", 7)] * 500
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    named = spark.createDataFrame([(c,) for c in {r[0] for r in rows} | {99}], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in repair_summary(turns, named).collect()}
    expected = {c: plainly([r for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert found == expected | {99: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}
    assert found[70][-2] == "K" * 25_000


def test_repaired_roles_alternate_and_no_turns(spark):
    rows = [(1, 0, "assistant", "Hi.", 0), (1, 1, "assistant", "What?", 0), (2, 0, "system", "Be kind.", 0)]
    reports, repaired = repair(spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r) for r in repaired.collect()) == [(1, 0, "user", "Hi."), (1, 1, "assistant", "What?")]
    assert sorted((r.conv_id, r.audit) for r in reports.collect()) == [(1, "RK"), (2, "D")]
    reports, repaired = repair(spark.createDataFrame([], SCHEMA))
    assert (reports.count(), repaired.count()) == (0, 0)
