"""Chats formatted for training as prefix trees, with shared turns written once.

A template marks each turn with its role. Conversations that start with the same turns
share those nodes of a tree, which is written depth first: a node's text once, then
what follows it. Each node carries the position that its text has in a conversation,
the stretches of the pack that its ancestors take, which is all that it may attend to
besides itself, and the stretch that counts towards the loss, an assistant's words.

Sorting conversations by hashes of their turns brings shared beginnings together, and
the sorted order is cut by range, so a first turn that a third of all conversations
share fills many packs side by side. A pack also ends when it is full; the next one
repeats the turns it needs.

Control strings inside texts are escaped with a backslash, which ``plain`` undoes.
Lengths and places are in code points.

Defined results: a null role or text is empty. Rows of a conversation are ordered by
turn, then role and text, and repeated rows are repeated turns. An empty table gives no
packs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Code points and conversations after which a pack is full.
PACK_CHARS, PACK_CHATS = 200_000, 1_000
#: Backslashes, and the first character of this template's marks and of those that other chat models know.
CONTROL = re.compile(r"\\|<(?=\||/?s>|</?SYS>>)|\|(?=>)|\[(?=/?INST\])")
TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
NODE = "start int, end int, position int, loss_start int, loss_end int, ancestors array<struct<start int, end int>>"
PACK = f"text string, nodes array<struct<{NODE}>>, chats array<struct<chat long, node int>>"


def escaped(text: str) -> str:
    return CONTROL.sub(lambda m: m[0] + "\\", text)


def plain(text: str) -> str:
    return re.sub(r"\\(\\)|\\", r"\1", text)


class Pack:
    """One tree walk being written."""

    def __init__(self):
        self.parts: list[str] = []
        self.chars = 0
        self.nodes: list[dict] = []
        self.chats: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []  # turns of the last conversation and their nodes

    def add(self, chat: int, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            above = self.nodes[self.path[-1][1]] if self.path else None
            opening, words = f"<|{escaped(role)}|>\n", escaped(text)
            start, first = self.chars, self.chars + len(opening)
            counted = role == "assistant"
            self.parts.append(f"{opening}{words}<|end|>\n")
            self.chars += len(self.parts[-1])
            self.nodes.append({
                "start": start,
                "end": self.chars,
                "position": above["position"] + above["end"] - above["start"] if above else 0,
                "loss_start": first if counted else start,
                "loss_end": first + len(words) if counted else start,
                "ancestors": [*above["ancestors"], {"start": above["start"], "end": above["end"]}] if above else [],
            })
            self.path.append(((role, text), len(self.nodes) - 1))
        self.chats.append({"chat": chat, "node": self.path[-1][1]})

    def row(self) -> pd.DataFrame:
        return pd.DataFrame({"text": ["".join(self.parts)], "nodes": [self.nodes], "chats": [self.chats]})


def packed(df: DataFrame, chat: str, turn: str, role: str, text: str) -> DataFrame:
    """One row for each pack: its ``text``, its ``nodes`` in writing order, and the last node of each of its ``chats``."""
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    chats = df.groupBy(F.col(chat).cast("long").alias("chat")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    order = F.transform("turns", lambda t: F.lpad(F.hex(F.xxhash64(t["role"], t["text"])), 16, "0"))
    sorted_chats = chats.withColumn("path", F.array_join(order, "")).repartitionByRange("path", "chat").sortWithinPartitions("path", "chat")

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = Pack()
        for batch in batches:
            for chat, turns in zip(batch.chat, batch.turns, strict=True):
                if pack.chars >= PACK_CHARS or len(pack.chats) >= PACK_CHATS:
                    yield pack.row()
                    pack = Pack()
                pack.add(chat, [(t["role"], t["text"]) for t in turns])
        if pack.chats:
            yield pack.row()

    return sorted_chats.select("chat", "turns").mapInPandas(written, PACK)


def read_back(packs: DataFrame) -> DataFrame:
    """``chat``, its ``turns`` (role and text), the text under its ``loss`` mask, and it as ``formatted``, from packs alone."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, nodes, chats in batch.itertuples(index=False):
                by_start = {n["start"]: n for n in nodes}
                rows = []
                for chat in chats:
                    last = nodes[chat["node"]]
                    way = [*(by_start[a["start"]] for a in last["ancestors"]), last]
                    formatted = "".join(text[n["start"] : n["end"]] for n in way)
                    turns = [{"role": plain(r), "text": plain(t)} for r, t in TURN.findall(formatted)]
                    rows.append((chat["chat"], turns, "".join(plain(text[n["loss_start"] : n["loss_end"]]) for n in way), formatted))
                yield pd.DataFrame(rows, columns=["chat", "turns", "loss", "formatted"])

    return packs.mapInPandas(read, "chat long, turns array<struct<role string, text string>>, loss string, formatted string")
