"""Conversation repair against a search over whole edit texts.  All messages are made up for
the tests."""

import random

from marketlens.llm import conversations, transfers

SCHEMA = "conv_id long, turn long, role string, text string, position long, audit string"


def _with_insertions(best):
    found = dict(best)
    for _ in range(4):
        for state, (cost, edits) in list(found.items()):
            for role in "ua":
                after, option = transfers.AFTER.get((state, role)), (cost + 3, edits + "I")
                if after is not None and (after not in found or option < found[after]):
                    found[after] = option
    return found


def _cheapest(symbols):
    """The least cost and the first of its edit texts, one message after the other."""
    best = {0: (0, "")}
    for s in symbols:
        role, fault = divmod(transfers.SYMBOLS.index(s), 4)
        options = []
        for state, (cost, edits) in _with_insertions(best).items():
            options.append((state, cost + 4, edits + "D"))
            if fault in (0, 3):
                for initial, price, edit in [("sua?"[role], 0, "K"), ("u", 3, "R"), ("a", 3, "R")]:
                    if (state, initial) in transfers.AFTER:
                        options.append((transfers.AFTER[state, initial], cost + price + fault, edits + edit))
        best = {}
        for state, *option in options:
            best[state] = min(best.get(state, (10 ** 9, "")), tuple(option))
    ended = _with_insertions(best)
    return min(ended[s] for s in (0, 3) if s in ended)


def _faults(messages):
    """The symbols of one conversation's messages, which are in order."""
    seen, symbols = set(), ""
    for _, role, text in messages:
        ink = (text or "").rstrip(" \t\n\x0b\x0c\r")
        fault = 1 if not ink else 2 if (role, text) in seen else 0 if ink[-1] in ".!?" else 3
        seen.add((role, text))
        symbols += transfers.SYMBOLS[4 * ("sua".find(role[0]) if role and role[0] in "sua" else 3) + fault]
    return symbols


def test_tables_of_shared_grammar_equal_a_plain_search():
    rng = random.Random(5)
    sequences = ["".join(rng.choices("AEIEIEIMFGHLKBCD", k=rng.randrange(12))) for _ in range(400)] + ["EI" * 60, "E" * 30]
    rules, written = transfers.pair_grammar(sequences)

    def expand(symbol):
        return transfers.SYMBOLS[symbol] if symbol < 16 else "".join(map(expand, rules[symbol - 16]))

    assert ["".join(map(expand, w)) for w in written] == sequences
    pairs = [(i, pair) for w in written for i, pair in enumerate(zip(w, w[1:])) if pair[0] != pair[1]]
    assert len({p for _, p in pairs}) == len(pairs)
    for sequence, table in transfers.tables(sequences).items():
        ended = transfers.combine(table, transfers.INSERTIONS)
        assert min((e[0], str(e[1])) for e in (ended[0], ended[3]) if e) == _cheapest(sequence)


def _rows(rng, conv, length):
    rows = []
    for turn in range(length):
        role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
        text = rng.choice(["Yes.", "No!", "cut off", "", " \t\n", None, f"Number {turn}? ", f"é {turn}"])
        rows.append((conv, rng.choice([turn, turn, turn + 1, None]), role, text, 0, "x"))
    return rows


def test_faults_edits_and_repaired_messages(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", 4)  # so that long conversations take several steps
    rng = random.Random(7)
    rows = [r for conv, length in enumerate([1, 2, 3, 4, 5, 8, 9, 30, 70] * 3) for r in _rows(rng, conv, length)]
    rows += _rows(rng, None, 6) + [(99, 0, "user", "Hello.", 0, "x"), (99, 3, "assistant", "Hi.", 0, "x")] * 2
    messages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {r.conv_id: r for r in conversations.diagnose(messages).collect()}
    repaired = {}
    for r in conversations.repair(messages, conversations.diagnose(messages)).collect():
        repaired.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    assert set(found) == {r[0] for r in rows}
    for conv, got in found.items():
        own = sorted(((t, role, text) for c, t, role, text, *_ in rows if c == conv),
                     key=lambda m: (m[0] is not None, m[0] or 0, m[1] is not None, m[1] or "", m[2] or ""))
        symbols, turns = _faults(own), {t for t, *_ in own if t is not None}
        assert [got.blank, got.duplicate, got.truncated] == [
            sum(transfers.SYMBOLS.index(s) % 4 == f for s in symbols) for f in (1, 2, 3)]
        initials = [(m[1] or "?")[:1] for m in own]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert got.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert (got.cost, got.audit) == _cheapest(symbols)
        left, kept = iter(own), []
        for edit in got.audit:
            message = (None, None, "") if edit == "I" else next(left)
            if edit != "D":
                kept.append((message[1] if edit == "K" else None, message[2]))
        after = repaired.get(conv, [])
        assert [p for p, *_ in after] == list(range(len(kept)))
        assert [t for *_, t in after] == [t for _, t in kept]
        assert all(role in (None, r) for (_, r, _), (role, _) in zip(after, kept))
        roles = "".join(r[0] for _, r, _ in after)
        assert not roles or roles.removeprefix("s").replace("ua", "") == ""
    assert conversations.diagnose(messages.limit(0)).count() == 0
