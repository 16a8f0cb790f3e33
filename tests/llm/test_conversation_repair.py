"""Repairs against a search through all strings of edits, on made-up conversations."""

import random
import re

from churnscope.llm.conversation_repair import cheapest_edits, repair_plan, repaired_messages

FORM = re.compile(r"(s?(ua)+)?")


def best_repair(letters):
    """Cost, edits and role letters, by trying every message's edits and keeping the best for each role so far."""
    def inserted(found):
        for _ in range(2):
            for roles, (cost, edits) in list(found.items()):
                for role in "ua":
                    option = (cost + 3, edits + "I")
                    found[roles + role] = min(found.get(roles + role, option), option)
        return found

    def shortest(found):
        # Only the last role and whether there is any matter for what follows.
        best = {}
        for roles, option in found.items():
            if FORM.fullmatch(roles) or FORM.fullmatch(roles + "a") or FORM.fullmatch(roles + "ua"):
                best[roles[-1:]] = min(best.get(roles[-1:], (*option, roles)), (*option, roles))
        return {roles: (cost, edits) for cost, edits, roles in best.values()}

    found = {"": (0, "")}
    for letter in letters:
        after = {}
        for roles, (cost, edits) in inserted(dict(found)).items():
            options = [(roles, cost + 4, "D")]
            if letter != "-":
                extra = 3 * letter.isupper()
                options += [(roles + letter.lower(), cost + extra, "K"), (roles + "u", cost + 3 + extra, "R"), (roles + "a", cost + 3 + extra, "R")]
            for new, price, edit in options:
                after[new] = min(after.get(new, (price, edits + edit)), (price, edits + edit))
        found = shortest(after)
    return min((cost, edits, roles) for roles, (cost, edits) in inserted(found).items() if FORM.fullmatch(roles))


def test_cheapest_edits():
    rng = random.Random(3)
    for _ in range(3000):
        letters = "".join(rng.choices("suaxSUAX-", k=rng.randint(0, 9)))
        assert cheapest_edits(letters) == best_repair(letters)[:2], letters
    long = "".join(rng.choices("suauauauaU-x", k=5000))
    assert cheapest_edits(long) == best_repair(long)[:2]


def expected(rows):
    """Faults, cost, edits and repaired messages of one conversation, given in order."""
    seen, letters, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        letters += "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
    turns = {turn for turn, _, _ in rows if turn is not None}
    cost, edits, roles = best_repair(letters)
    initials = [role[:1] or " " for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    left, messages, due = iter(rows), [], iter(roles)
    for edit in edits:
        row = None if edit == "I" else next(left)
        if edit != "D":
            role = {"u": "user", "a": "assistant", "s": None}[next(due)]
            messages.append((row[1], row[2]) if edit == "K" else (role, row[2] if row else ""))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *faults.values(), illegal, cost, edits), messages


def test_made_up_conversations(spark):
    rng = random.Random(4)
    conversations = {None: [(None, None, None), (0, "user", "Hi.")]}
    for k in range(200):
        turns = sorted(rng.sample(range(12), rng.randint(1, 8)))
        rows = [(turn, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(["Yes. ", "No!\n", "é?", "Well", " \t\x0b", "", None])) for turn in turns]
        if k % 9 == 0:
            rows.insert(0, (None, "system", "Be kind."))
        if k % 7 == 0:
            rows.append(rows[-1])
        conversations[k] = rows
    data = [(k, *row, "x") for k, rows in conversations.items() for row in rows]
    rng.shuffle(data)
    messages = spark.createDataFrame(data, "conv_id long, turn long, role string, text string, hash string")
    plan = repair_plan(messages)
    wanted = {k: expected([(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]) for k, rows in conversations.items()}
    assert {row.conv_id: tuple(row)[1:] for row in plan.collect()} == {k: figures for k, (figures, _) in wanted.items()}
    found = {}
    for row in sorted(repaired_messages(messages, plan).collect(), key=lambda row: row.position):
        found.setdefault(row.conv_id, []).append((row.role, row.text))
    assert found == {k: left for k, (_, left) in wanted.items() if left}


def test_empty_table(spark):
    messages = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repaired_messages(messages, repair_plan(messages)).count() == 0
