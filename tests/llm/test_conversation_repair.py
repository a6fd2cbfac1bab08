"""Conversation repair against a search over all edits, on made-up chats."""

from __future__ import annotations

import hashlib
import heapq
import random

import numpy as np

from crawlscope.llm import conversation_repair, turn_edits


def follows(last):
    return "assistant" if last == "u" else "user"


def searched(turns):
    """Cost, letters and repaired turns of the cheapest, then alphabetically least edits of (role, text, fault)."""
    queue, settled = [(0, "", 0, "", ())], {}
    while queue:
        cost, letters, k, last, out = heapq.heappop(queue)
        if settled.setdefault((k, last), cost) < cost:
            continue
        if k == len(turns) and last in ("", "a"):
            return cost, letters, out
        heapq.heappush(queue, (cost + 3, letters + "I", k, follows(last)[0], (*out, (follows(last), ""))))
        if k < len(turns):
            role, text, fault = turns[k]
            heapq.heappush(queue, (cost + 4, letters + "D", k + 1, last, out))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                if role[:1] == follows(last)[0] or (role[:1] == "s" and not last):
                    heapq.heappush(queue, (cost + more, letters + "K", k + 1, role[:1], (*out, (role, text))))
                heapq.heappush(queue, (cost + more + 3, letters + "R", k + 1, follows(last)[0], (*out, (follows(last), text))))


def expected(rows):
    """The audit of one conversation's (turn, role, text)."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    seen, turns = set(), []
    for _, _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [t for known, t, _, _ in rows if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = [sum(f == kind for _, _, f in turns) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, letters, out = searched(turns)
    return (gaps, *faults, illegal, cost, letters, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()), out


def made_up_chats():
    rng = random.Random(6)
    texts = ["Yes.", "no", " \n", None, "", "What now?", "Wait!  \n", " ", "same.", "same."]
    chats = {}
    for k in range(150):
        turns = [(rng.choice([*range(9), None]), rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool", ""]), rng.choice(texts)) for _ in range(rng.randint(1, 7))]
        chats[k if k else None] = turns
    chats[500] = [(n, ("user", "assistant")[n % 2], f"line {n}" + "." * (n % 11 > 0)) for n in range(900) if n % 13]
    return chats


def test_audits_and_turns(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "CHUNK_TURNS", 100)
    chats = made_up_chats()
    rows = [(c, *turn, 1, "x") for c, turns in chats.items() for turn in turns]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int, id string")
    wanted = {c: expected(turns) for c, turns in chats.items() if c != 500}
    found = {r.conv_id: tuple(r[1:]) for r in conversation_repair.audits(docs).collect()}
    assert {c: row for c, row in found.items() if c != 500} == {c: row for c, (row, _) in wanted.items()}
    assert found[500][0] == 69 and len(found[500][6]) >= 830
    out = {}
    for r in conversation_repair.repaired_turns(docs).orderBy("conv_id", "place").collect():
        out.setdefault(r.conv_id, []).append((r.role, r.text))
    assert all(tuple(out.get(c, ())) == turns for c, (_, turns) in wanted.items())
    long = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out[500]).encode()).hexdigest()
    assert long == found[500][7]


def test_text_keys_and_empty_table(spark):
    docs = spark.createDataFrame([("a", 1, "user", "Hi.")], "conv_id string, turn int, role string, text string")
    assert [(r.conv_id, r.audit, r.cost) for r in conversation_repair.audits(docs).collect()] == [("a", "KI", 3)]
    assert conversation_repair.audits(docs.limit(0)).count() == 0
    assert turn_edits.cheapest_edits(np.array([0, 0]), np.zeros(0, int), np.zeros(0, int)).cost.tolist() == [0, 0]
