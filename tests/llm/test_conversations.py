"""Cheapest repairs of made-up conversations, against a search over all edits."""

import hashlib
import random
from functools import cache

import pytest

from filefeed.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, edit int"
SPACE = " \t\n\x0b\x0c\r"


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        body = text.rstrip(SPACE)
        out.append("blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Cost, edits and repaired lines, by trying every edit at every place."""
    found = faults(turns)

    @cache
    def best(i, roles, inserted):
        # ``roles`` is what matters of the output so far: its last initial, or none.
        ways = [(0, "", ())] if i == len(turns) and roles in ("", "a") else []
        if i < len(turns):
            _, role, text = turns[i]
            cost, audit, lines = best(i + 1, roles, 0)
            ways.append((2 + cost, "D" + audit, lines))
            if found[i] not in ("blank", "duplicate"):
                extra = 5 if found[i] == "truncated" else 0
                for letter, new, price in (("K", role, 0), ("R", "user", 1), ("R", "assistant", 1)):
                    if (roles, new[:1]) in (("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")):
                        cost, audit, lines = best(i + 1, new[:1], 0)
                        ways.append((price + extra + cost, letter + audit, (f"{new}:{text}", *lines)))
        for new in ("user", "assistant") if inserted < 3 else ():
            if (roles, new[:1]) in (("", "u"), ("s", "u"), ("u", "a"), ("a", "u")):
                cost, audit, lines = best(i, new[:1], inserted + 1)
                ways.append((5 + cost, "I" + audit, (f"{new}:", *lines)))
        return min(ways, default=(10**6, "", ()))

    return best(0, "", 0)


def expected(turns):
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    found = faults(turns)
    cost, audit, lines = cheapest(tuple(turns))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def made_up():
    """Invented conversations with every kind of fault, ties and odd rows."""
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "no end", "", " \n", None, "Right. ", "Ça va.\x85", "ends here.\n"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    talks = {i: [(rng.choice([None, *range(n + 1)]) if rng.random() < 0.3 else k, rng.choice(roles), rng.choice(texts)) for k in range(n)]
             for i, n in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, 12] * 12)}
    talks[None] = [(0, "user", "Hello."), (1, "assistant", "Hello."), (1, "assistant", "Hello.")]
    talks[500] = [(k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(700)]
    return talks


def test_repairs_equal_a_full_search(spark, made_up):
    rows = [(i, *row, 0) for i, talk in made_up.items() for row in talk]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r[0]: tuple(r[1:]) for r in conversations.report(table).collect()}
    assert found[500][5:7] == (0, "K" * 700)
    want = {i: expected(talk) for i, talk in made_up.items() if i != 500}
    assert {i: r for i, r in found.items() if i != 500} == want


def test_repaired_turns_alternate(spark, made_up):
    rows = [(i, *row, 0) for i, talk in made_up.items() for row in talk]
    found = conversations.repair(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r.edit != "I" for r in found) == len(rows)
    assert all(r.text == "" and r.turn is None for r in found if r.edit == "I")
    talks = {}
    for r in found:
        if r.edit != "D":
            talks.setdefault(r.conv_id, []).append(r.role[0])
    for initials in map("".join, talks.values()):
        assert initials.removeprefix("s").replace("ua", "") == "" and initials != "s"
    assert conversations.report(spark.createDataFrame([], SCHEMA)).count() == 0
