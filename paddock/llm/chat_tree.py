"""Format conversations for training, with turns that conversations share from the start stored once.

Conversations with the same first turns are branches of one tree.  The tree is
laid out depth first: each conversation adds a block with the turns that no
earlier one had.  A block's tokens continue the position ids of the turns
before it and attend to these turns, wherever they lie, and to the block itself
up to their own place.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.batches import add_columns
from paddock.llm.bpe import encoding_of, encoder
from paddock.session import shared_root

_CONTROL = re.compile(r"<(\\*)(/?turn)")
_ESCAPED = re.compile(r"<\\(\\*)(/?turn)")
_TURN = re.compile(r"<turn ([^>]*)>\n(.*?)</turn>\n", re.S)
#: Roles whose texts are learned.
LEARNED = {"assistant"}


def escape(text: str) -> str:
    """A backslash more in every string that could be read as a turn mark."""
    return _CONTROL.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1\2", text)


def turn_parts(role: str | None, text: str | None) -> tuple[str, str, str]:
    """Opening mark, escaped text and closing mark of a turn."""
    name = (role or "").replace("&", "&amp;").replace(">", "&gt;")
    return f"<turn {name}>\n", escape(text or ""), "</turn>\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """``(role, text)`` of every turn of a formatted conversation."""
    return [(role.replace("&gt;", ">").replace("&amp;", "&"), unescape(text)) for role, text in _TURN.findall(formatted)]


def _chain(turns) -> tuple[list[bytes], bytes]:
    """An id for each turn that depends on all turns up to it, and the ids joined."""
    ids, before = [], b""
    for turn in turns:
        role, text = (turn["role"] or "").encode(), (turn["text"] or "").encode()
        before = hashlib.blake2b(before + len(role).to_bytes(4, "little") + role + text, digest_size=16).digest()
        ids.append(before)
    return ids, b"".join(ids)


_SPANS = "array<struct<start:bigint,end:bigint>>"


def pack_conversations(turns: DataFrame, rank_path: str) -> tuple[DataFrame, DataFrame]:
    """Lay out ``turns(conv_id, turn, role, text)`` as one stream of tokens, in blocks.

    The blocks: ``start`` (place in the stream), ``n_tokens``, ``token_ids``
    (packed little-endian unsigned 32-bit integers), ``position`` (id of the
    first token's position; the others follow), ``sees`` (spans of the stream
    that hold the turns before the block) and ``loss`` (spans within the block
    that are learned: assistant texts without marks).

    The conversations: ``conv_id, spans``, the parts of the stream that hold its
    turns in order.  Each span begins where a block begins.

    NULL texts and roles are empty.  Turns are ordered by turn, role and text, NULL
    first; repeated rows are repeated turns.  A NULL conv_id is a conversation of
    its own.  Empty input gives empty tables.
    """
    spark = turns.sparkSession
    shared_root(spark)
    with open(rank_path, "rb") as file:
        ranks = file.read()
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    # The order of the joined ids brings conversations with the same first turns together.
    placed = add_columns(whole, ["turns"], "ids array<binary>, path binary", lambda: _chain) \
        .orderBy("path", "conv_id").drop("path").withColumn("place", F.monotonically_increasing_id()).checkpoint()
    steps = placed.select("place", F.posexplode("ids").alias("depth", "id"))
    owners = steps.groupBy("id").agg(F.min("place").alias("owner"))
    # Turns that conversation `place` takes from the block of conversation `owner`.
    shares = steps.join(owners, "id").groupBy("place", "owner").agg(
        F.min("depth").alias("from_depth"), F.max("depth").alias("to_depth")).checkpoint()

    def start():
        to_ids = encoder(ranks)

        def block(conversation, first):
            ids, ends, loss, n = [], [], [], 0
            for turn in conversation[first:]:
                for at, part in enumerate(turn_parts(turn["role"], turn["text"])):
                    ids.append(to_ids(part))
                    if at == 1 and turn["role"] in LEARNED:
                        loss.append({"start": n, "end": n + len(ids[-1])})
                    n += len(ids[-1])
                ends.append(n)
            return np.concatenate(ids).tobytes(), n, ends, loss
        return block

    own = shares.where("place = owner").select("place", F.col("from_depth").alias("first"))
    blocks = add_columns(placed.select("place", "turns").join(own, "place"), ["turns", "first"],
                         f"token_ids binary, n_tokens bigint, ends array<bigint>, loss {_SPANS}", start).drop("turns").checkpoint()
    # The upper bits of a place number its partition, so running sums need no pass over all blocks in one task.
    part = F.shiftright("place", 33)
    totals = blocks.groupBy(part.alias("part")).agg(F.sum("n_tokens").alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    running = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("place")) - F.col("n_tokens")
    starts = blocks.select("place", "first", "ends", "n_tokens", part.alias("part")).withColumn("running", running) \
        .join(before, "part").select(F.col("place").alias("owner"), "first", "ends", (F.col("before") + F.col("running")).alias("start"))
    spans = shares.join(starts, "owner").groupBy("place").agg(F.array_sort(F.collect_list(F.struct(
        "from_depth", "start", (F.col("start") + F.get("ends", F.col("to_depth") - F.col("first"))).alias("end")))).alias("spans")) \
        .select("place", F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("spans")) \
        .checkpoint()
    earlier = F.slice("spans", 1, F.size("spans") - 1)
    packed = blocks.join(spans, "place").select(
        F.element_at("spans", -1)["start"].alias("start"), "n_tokens", "token_ids",
        F.aggregate(earlier, F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]).alias("position"),
        earlier.alias("sees"), "loss")
    return packed, placed.select("conv_id", "place").join(spans, "place").select("conv_id", "spans")


def read_conversations(blocks: DataFrame, conversations: DataFrame, rank_path: str) -> DataFrame:
    """``(conv_id, formatted, turns, learned)`` read back from the packed tokens.

    ``formatted`` is the text with its marks, ``turns`` the roles and original
    texts, ``learned`` the original texts under the loss mask, in order.
    """
    with open(rank_path, "rb") as file:
        ranks = file.read()

    def start():
        encoding = encoding_of(ranks)

        def read(pieces):
            formatted, learned = [], []
            for piece in pieces:
                ids = np.frombuffer(piece["token_ids"], "<u4").tolist()
                formatted.append(encoding.decode_bytes(ids))
                learned += [unescape(encoding.decode_bytes(ids[s["start"]:s["end"]]).decode())
                            for s in piece["loss"] if s["end"] <= len(ids)]
            text = b"".join(formatted).decode()
            return text, [{"role": role, "text": said} for role, said in parse_turns(text)], learned
        return read

    parts = conversations.withColumn("row", F.monotonically_increasing_id()) \
        .select("conv_id", "row", F.posexplode("spans").alias("at", "span")) \
        .join(blocks.select("start", "token_ids", "loss"), F.col("span.start") == F.col("start"))
    used = F.expr("substring(token_ids, 1, cast(4 * (span.end - span.start) as int))")
    whole = parts.groupBy("row").agg(F.first("conv_id").alias("conv_id"), F.array_sort(F.collect_list(
        F.struct("at", used.alias("token_ids"), "loss"))).alias("pieces"))
    return add_columns(whole.drop("row"), ["pieces"], "formatted string, turns array<struct<role:string,text:string>>, "
                                                      "learned array<string>", start).drop("pieces")


def conversation_digests(turns: DataFrame, rank_path: str) -> DataFrame:
    """Pack ``turns`` and read every conversation back: counts and digests of its turns and of what is learned."""
    read = read_conversations(*pack_conversations(turns, rank_path), rank_path)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
