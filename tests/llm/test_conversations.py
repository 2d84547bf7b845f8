"""Conversation repair against an exhaustive search on made-up turns."""

import hashlib
import heapq
import random

from ledgerlake.llm.conversations import conversation_digests, plan_repairs, repaired_turns

SPACES = " \t\n\x0b\x0c\r"


def faults_of(turns):
    seen, out = set(), []
    for _, role, text in turns:
        ink = text.rstrip(SPACES)
        out.append("blank" if not ink else "duplicate" if (role, text) in seen else "" if ink[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def brute(turns):
    """Cheapest edits by uniform-cost search over whole edit strings, cheapest first and then in ASCII order."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).digest()))
    faults = faults_of(turns)
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, lines = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            break
        if (at, last) in done:
            continue
        done.add((at, last))
        speaker = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 3, audit + "I", at, speaker[0], (*lines, f"{speaker}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, lines))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 * (faults[at] == "truncated")
                heapq.heappush(heap, (cost + 3 + extra, audit + "R", at + 1, speaker[0], (*lines, f"{speaker}:{text}")))
                if role[:1] == speaker[0] or role[:1] == "s" and not last:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role[0], (*lines, f"{role}:{text}")))
    numbers = {t for t, _, _ in turns} - {None}
    initials = [r[:1] for _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit), lines


def made_up(rnd, length):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "u2", None]
    texts = ["a.", "b!", "c? ", "open", "ends. here", " \n", "", None] + [f"text {i}." for i in range(30)]
    numbers = [rnd.choice([None, *range(-2, 2 * length)]) if rnd.random() < 0.2 else i for i in range(length)]
    return [(n, rnd.choice(roles[:2 + rnd.randint(0, 6)]), rnd.choice(texts)) for n in numbers]


def test_same_as_exhaustive_search(spark):
    rnd = random.Random(5)
    conversations = {i: made_up(rnd, rnd.choice([1, 2, 3, 4, 6, 9, 14])) for i in range(250)}
    conversations |= {None: made_up(rnd, 5), 900: made_up(rnd, 400), 901: [(i, "user", "a." if i % 9 else "no end") for i in range(3000)]}
    conversations[902] = [(1, "user", "x " * 100_000 + "."), (3, "assistant", "y.")]
    rows = [(i, *t, "x") for i, turns in conversations.items() for t in turns]
    rnd.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, Audit string").repartition(3)
    plans = plan_repairs(turns)
    want = {i: brute(turns) for i, turns in conversations.items()}
    assert {r.conv_id: tuple(r)[1:] for r in plans.collect()} == {i: plan for i, (plan, _) in want.items()}
    repaired = repaired_turns(turns, plans)
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {i: list(kept) for i, (_, kept) in want.items() if kept}
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(repaired).collect()}
    assert digests == {i: hashlib.sha256("\n".join(kept).encode()).hexdigest() for i, kept in lines.items()}


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert plan_repairs(none).count() == 0
    assert conversation_digests(repaired_turns(none, plan_repairs(none))).count() == 0
