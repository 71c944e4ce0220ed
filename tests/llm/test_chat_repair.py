"""Chat repair against a search over all edits, on small made-up chats."""

import hashlib
import heapq
import random

from churnlens.llm import chat_repair

COSTS = {"D": 3, "I": 2, "R": 2, "K": 0}


def cheapest(codes: str) -> tuple[int, str]:
    """The first of the cheapest edits, found by trying them in order of cost and alphabet."""
    waiting = [(0, "", 0, "start")]
    while True:
        cost, done, at, last = heapq.heappop(waiting)
        if at == len(codes) and last in ("start", "a"):
            return cost, done
        needed = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 2, done + "I", at, needed))
        if at == len(codes):
            continue
        code = codes[at]
        heapq.heappush(waiting, (cost + 3, done + "D", at + 1, last))
        if code != "x":
            heapq.heappush(waiting, (cost + 2 + code.isupper(), done + "R", at + 1, needed))
            if code.lower() == needed or code.lower() == "s" and last == "start":
                heapq.heappush(waiting, (cost + code.isupper(), done + "K", at + 1, code.lower()))


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    drawn = random.Random(3)
    for _ in range(300):
        codes = "".join(drawn.choices("suaoSUAOx", k=drawn.randint(1, 7)))
        assert chat_repair.plain("".join(chat_repair.edits(codes))) == cheapest(codes)[1], codes
    assert "".join(chat_repair.edits("ua" * 20_000)) == "K" * 40_000


def test_repaired_chats_and_reports(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),  # sound
        (2, 0, "assistant", "Well."), (2, 3, "user", "So?"), (2, 3, "user", "So?"), (2, 4, "user", None),  # gap, repeat, blank
        (None, None, None, "No role."), (None, 5, "assistant", "cut off"),
        (4, 0, "user", "long " * 50_000 + "."), (4, 1, "assistant", "Yes.\n"),
    ]
    chats = spark.createDataFrame([(*r, "kept out", 1) for r in rows], "id long, turn long, role string, text string, place string, run int")
    edited = chat_repair.repaired(chats, "id", "turn", "role", "text").cache()
    found = {r.chat: r for r in chat_repair.reports(edited).collect()}
    assert {c: r.audit for c, r in found.items()} == {1: "KKK", 2: "IKKDDI", None: "RK", 4: "KK"}
    assert (found[2].gaps, found[2].blank, found[2].duplicate, found[2].truncated) == (2, 1, 1, 0)
    assert found[1].cost == 0 and found[1].repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hello.").hexdigest()
    kept = edited.filter("edit != 'D'").orderBy("chat", "place", "step").collect()
    for chat in found:
        roles = "".join(r.role[0] for r in kept if r.chat == chat).removeprefix("s")
        assert roles == "ua" * (len(roles) // 2)
    assert chat_repair.reports(chat_repair.repaired(chats.limit(0), "id", "turn", "role", "text")).count() == 0
