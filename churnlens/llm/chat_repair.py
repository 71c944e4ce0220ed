"""Repairs chats whose turns are blank, repeated, cut off or out of order, with the fewest edits.

A sound chat has at most one system message, then user and assistant in turn, ending with the
assistant. Messages can be kept (free), given the role of user or assistant (2), deleted (3) or
inserted with an empty text (2). Blank and repeated messages must go, and a message that
breaks off costs 1 unless it is deleted. Among equally cheap repairs, the one whose edits
(D, I, K, R for delete, insert, keep, new role) come first in the alphabet is taken.

The repair is found by divide and conquer in linear space. What a chat needs next depends on one
of four states. Costs of reaching each state are computed forward to the middle message and
backward from the end; the cheapest crossing, and of equals the one reached by the first edits in the
alphabet, splits the chat into two smaller tasks.

Messages are dealt to tasks by their order, so a very long chat is spread over many of them. Only
one character for each message reaches the task that repairs a chat, and its edits go back to
where the messages are.

Defined results: messages go by turn (nulls first), then role, then text. A null role or text
counts as empty. A role counts by its first letter: s, u or a; any other must change or go. Repeated
rows are repeated messages. Chats with a null id are one chat. Extra columns are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored

#: ASCII white space, as in ``[\\x20\\x09-\\x0D]``.
BLANKS = " \t\n\x0b\x0c\r"
#: Consecutive rows of a task, as a power of two, whose codes travel together.
RUN = 14

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
NEVER = 1 << 60
#: Inserted messages that may precede a message: the letters, the state after them and their cost.
INSERTS = {
    state: [("", state, 0), ("Ia", ASSISTANT, 2)] if state == USER else [("", state, 0), ("Iu", USER, 2)] + [("IuIa", ASSISTANT, 4)] * (state != ASSISTANT)
    for state in STATES
}
#: What is still missing at the end of a chat.
ENDINGS = {START: ("", 0), SYSTEM: ("IuIa", 4), USER: ("Ia", 2), ASSISTANT: ("", 0)}


def plain(edits: str) -> str:
    """The edits alone, without the roles they give."""
    return edits.replace("u", "").replace("a", "")


@lru_cache(None)
def moves(code: str) -> list[list[tuple[int, str]]]:
    """For each state before a message and after it, the cost of the best edits and these edits.

    ``code`` is the first letter of a message's role, a capital if it breaks off, or x if it must go.
    """
    table = [[(NEVER, "")] * 4 for _ in STATES]
    cut = int(code.isupper())
    for before in STATES:
        for inserted, state, cost in INSERTS[before]:
            options = [(state, "D", 3)]
            if code != "x":
                needed = "a" if state == USER else "u"
                after = ASSISTANT if state == USER else USER
                options.append((after, "R" + needed, 2 + cut))
                if code.lower() == needed:
                    options.append((after, "K", cut))
                if code.lower() == "s" and state == START:
                    options.append((SYSTEM, "K", cut))
            for after, edit, more in options:
                best = table[before][after]
                table[before][after] = min(best, (cost + more, inserted + edit), key=lambda x: (x[0], plain(x[1])))
    return table


def forward(codes: str, start: int) -> list[tuple[int, int]]:
    """Cost of reaching each state from ``start``, and the alphabetical rank of the edits that do so."""
    reached = [(0 if s == start else NEVER, 0) for s in STATES]
    for code in codes:
        table = moves(code)
        ways = [min((reached[s][0] + table[s][t][0], reached[s][1], plain(table[s][t][1])) for s in STATES) for t in STATES]
        order = sorted({way[1:] for way in ways})
        reached = [(min(way[0], NEVER), order.index(way[1:])) for way in ways]
    return reached


def backward(codes: str, ends: list[int]) -> list[int]:
    """Cost of finishing from each state, given the costs of ending in each."""
    for code in reversed(codes):
        table = moves(code)
        ends = [min(table[s][t][0] + ends[t] for t in STATES) for s in STATES]
    return ends


def repair(codes: str, start: int, ends: list[int]) -> tuple[list[str], int]:
    """The best edits for each message and the state after them."""
    if len(codes) == 1:
        table = moves(codes)[start]
        end = min(STATES, key=lambda t: (table[t][0] + ends[t], plain(table[t][1])))
        return [table[end][1]], end
    half = len(codes) // 2
    reached, left = forward(codes[:half], start), backward(codes[half:], ends)
    middle = min(STATES, key=lambda s: (reached[s][0] + left[s], reached[s][1]))
    first, _ = repair(codes[:half], start, [0 if s == middle else NEVER for s in STATES])
    second, end = repair(codes[half:], middle, ends)
    return first + second, end


@lru_cache(10_000)
def edits(codes: str) -> tuple[str, ...]:
    """The best edits of a whole chat for each of its messages; what its end lacks goes with the last one."""
    found, end = repair(codes, START, [ENDINGS[s][1] for s in STATES])
    return (*found[:-1], found[-1] + ENDINGS[end][0])


def ending(text: Column) -> Column:
    """The last character of a text but white space, if any."""
    return F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))


def repaired(df: DataFrame, chat: str, turn: str, role: str, text: str) -> DataFrame:
    """Every edit in order: ``chat``, ``place`` and ``step`` that order them, ``edit``, and the message's ``turn``, ``role`` and ``text`` after it.

    Deleted messages stay in as edits; without them, the rows are the repaired chat. ``was`` is the
    role before the edit and ``fault`` blank, duplicate or truncated, both null for inserted messages.
    """
    rows = df.select(
        F.col(chat).alias("chat"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )
    order = ["chat", "turn", "role", "text"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    rows = stored(rows.withColumn("run", F.shiftright("place", RUN)))

    said = F.struct("chat", "role", F.sha2(F.col("text").cast("binary"), 256))
    light = rows.select("chat", "run", "place", "role", said.alias("said"), ending(F.col("text")).alias("ending"))
    again = light.groupBy("said").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1")
    fault = F.when(F.col("ending") == "", "blank").when(F.col("place") > F.col("first"), "duplicate").when(~F.col("ending").isin(".", "!", "?"), "truncated")
    letter = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    coded = light.join(again, "said", "left").withColumn("fault", fault).select("chat", "run", "place", "fault", code.alias("code"))

    lines = F.array_sort(F.collect_list(F.struct("place", "code", "fault"))).alias("lines")
    runs = coded.groupBy("chat", "run").agg(lines)
    codes = runs.select("chat", F.struct("run", F.array_join("lines.code", "").alias("codes")).alias("one"))
    chats = codes.groupBy("chat").agg(F.array_sort(F.collect_list("one")).alias("runs"))

    @F.pandas_udf("array<struct<run:long,edits:string>>")
    def edited(chats: pd.Series) -> pd.Series:
        out = []
        for runs in chats:
            found = iter(edits("".join(r["codes"] for r in runs)))
            out.append([{"run": r["run"], "edits": ",".join(next(found) for _ in r["codes"])} for r in runs])
        return pd.Series(out, dtype=object)

    done = chats.select("chat", F.explode(edited("runs")).alias("done")).select(F.col("chat").alias("of"), F.col("done.run").alias("at"), "done.edits")
    both = runs.join(done, F.col("chat").eqNullSafe(F.col("of")) & (F.col("run") == F.col("at")))
    each = both.select(F.explode(F.arrays_zip("lines", F.split("edits", ",").alias("edits"))).alias("one"))
    found = rows.join(each.select("one.lines.place", "one.lines.fault", "one.edits"), "place")
    steps = found.select("*", F.posexplode(F.regexp_extract_all("edits", F.lit("([DIKR][ua]?)"))).alias("step", "letters"))

    edit = F.left("letters", F.lit(1))
    given = F.when(F.right("letters", F.lit(1)) == "u", "user").when(F.right("letters", F.lit(1)) == "a", "assistant")
    inserted, nothing = edit == "I", F.lit(None)
    return steps.select(
        "chat", "place", "step", edit.alias("edit"),
        F.when(inserted, nothing).otherwise(F.col("turn")).alias("turn"),
        F.coalesce(given, "role").alias("role"),
        F.when(inserted, "").when(edit != "D", F.col("text")).alias("text"),
        F.when(inserted, nothing).otherwise(F.col("role")).alias("was"),
        F.when(inserted, nothing).otherwise(F.col("fault")).alias("fault"),
    )


COUNTED = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}


class Report:
    """What was wrong with one chat, read edit by edit; of its texts, only a running digest is kept."""

    def __init__(self, chat: object):
        self.chat, self.audit, self.digest = chat, [], hashlib.sha256()
        self.counts = dict.fromkeys(COUNTED, 0)
        self.turn = self.was = None
        self.begun = False

    def add(self, edit: str, turn: int | None, role: str, text: bytes | None, was: str | None, fault: str | None) -> None:
        self.audit.append(edit)
        self.counts["cost"] += COSTS[edit] + (fault == "truncated" and edit != "D")
        if edit != "I":
            if self.was is not None:
                self.counts["illegal"] += self.was[:1] + was[:1] not in ("su", "ua", "au")
            if turn is not None:
                self.counts["gaps"] += max(0, turn - self.turn - 1) if self.turn is not None else 0
                self.turn = turn
            if fault:
                self.counts[fault] += 1
            self.was = was
        if edit != "D":
            self.digest.update(b"\n" * self.begun + role.encode() + b":" + text)
            self.begun = True

    def row(self) -> tuple:
        return self.chat, *self.counts.values(), "".join(self.audit), self.digest.hexdigest()


def reports(edited: DataFrame) -> DataFrame:
    """For each chat of ``repaired``: missing turns (``gaps``), faults, ``illegal`` neighbours, ``cost``, the edits (``audit``) and a digest of its repaired lines."""
    kind = dict(edited.dtypes)["chat"]
    columns = ["chat", "edit", "turn", "role", F.col("text").cast("binary"), "was", "fault"]
    ordered = edited.repartition("chat").sortWithinPartitions("chat", "place", "step").select(*columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, done, schema = None, [], None

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), schema, strict=True)], schema=schema)

        for batch in batches:
            schema = pa.schema([("chat", batch.schema.field(0).type), *((c, pa.int64()) for c in COUNTED), ("audit", pa.string()), ("repaired_sha256", pa.string())])
            for chat, *line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if report is None or report.chat != chat:
                    if report is not None:
                        done.append(report.row())
                    report = Report(chat)
                report.add(*line)
            if len(done) > 1000:
                yield out()
                done = []
        if report is not None:
            done.append(report.row())
            yield out()

    return ordered.mapInArrow(run, f"chat {kind}, {', '.join(f'{c} long' for c in COUNTED)}, audit string, repaired_sha256 string")
