"""Chat formatting as prefix trees: turns that conversations share are written once."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowlens.session import cut_lineage

START, END = "<|im_start|>", "<|im_end|>"
#: The role whose texts are trained on.
LEARNED = "assistant"
#: Characters of conversations in one tree, about. Larger groups with the same first turn become several trees.
TREE_CHARS = 1_000_000


def escape(text: str) -> str:
    """Make control strings plain text: every ``<|`` gets a backslash inside, and ``<\\|`` one more."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """One turn in the template, and where its escaped text starts and ends."""
    head = f"{START}{escape(role.replace('\\', '\\\\').replace('\n', '\\n'))}\n"
    body = escape(text)
    return f"{head}{body}{END}\n", len(head), len(head) + len(body)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = []
    for turn in formatted.split(START)[1:]:
        role, _, text = turn[: -len(END) - 1].partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


def build_tree(conversations: list[tuple[int | None, list[tuple[str, str]]]]) -> dict:
    """One prefix tree as a sequence.

    In sorted order, conversations visit the tree depth first: each drops back
    to the turns it shares with the one before and adds the rest.
    """
    parts, nodes, leaves = [], [], []
    path: list[tuple[tuple[str, str], int]] = []
    at = 0
    for conv_id, turns in sorted(conversations, key=lambda c: (c[1], c[0] is None, c[0] or 0)):
        shared = 0
        while shared < min(len(path), len(turns)) and path[shared][0] == turns[shared]:
            shared += 1
        del path[shared:]
        for turn in turns[shared:]:
            text, begin, end = format_turn(*turn)
            parent = path[-1][1] if path else -1
            above = nodes[parent] if path else {"attends": [], "start": at, "end": at, "position": 0}
            attends = [dict(x) for x in above["attends"]]
            if path and attends and attends[-1]["end"] == above["start"]:
                attends[-1]["end"] = above["end"]
            elif path:
                attends.append({"start": above["start"], "end": above["end"]})
            learned = turn[0] == LEARNED
            nodes.append({"start": at, "end": at + len(text), "parent": parent, "attends": attends,
                          "position": above["position"] + above["end"] - above["start"],
                          "loss_start": at + begin if learned else at, "loss_end": at + end if learned else at})
            path.append((turn, len(nodes) - 1))
            parts.append(text)
            at += len(text)
        leaves.append({"conv_id": conv_id, "node": path[-1][1]})
    return {"text": "".join(parts), "nodes": nodes, "conversations": leaves}


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_NODE = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("parent", pa.int64()), ("position", pa.int64()),
                   ("attends", pa.list_(_SPAN)), ("loss_start", pa.int64()), ("loss_end", pa.int64())])
_TREE = pa.schema([("text", pa.string()), ("nodes", pa.list_(_NODE)),
                   ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("node", pa.int64())])))])
_TREE_DDL = ("text string, nodes array<struct<start: long, end: long, parent: long, position: long, "
             "attends: array<struct<start: long, end: long>>, loss_start: long, loss_end: long>>, "
             "conversations array<struct<conv_id: long, node: long>>")


def prefix_trees(turns: DataFrame, tree_chars: int = TREE_CHARS) -> DataFrame:
    """Format all conversations; those with the same initial turns share them.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored, and a null role or text is empty. Turns follow ``turn`` (nulls last),
    then role and text; repeated rows stay. Rows without ``conv_id`` form one conversation.

    Returns one row per tree. ``text`` is its characters, depth first.
    ``nodes`` are its turns: the span ``start`` to ``end``, the ``parent`` (-1
    for none), the ``position`` of the first character in its conversation (the others
    count on), the spans of its ancestors that it ``attends`` to beside itself, and the span under the
    loss mask, which is an assistant's escaped text. ``conversations`` names
    the last turn of each.

    A conversation is one training record and is held in memory as such. A first turn
    that very many conversations share is dealt to several trees, in an order that
    keeps conversations together that also share their next turns.
    """
    turns = turns.select(F.col("conv_id").cast("long"), F.struct(
        F.col("turn").isNull().alias("last"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).alias("t"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    whole = whole.withColumn("root", F.xxhash64(F.col("turns")[0]["role"], F.col("turns")[0]["text"]))
    chars = F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + F.length(t["text"]) + 30)
    whole = whole.withColumn("chars", chars)
    large = cut_lineage(whole.groupBy("root").agg(F.sum("chars").alias("all_chars")).where(F.col("all_chars") > tree_chars), "roots")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for conv_id, turns, root, more in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if held and (root != last or size + more > tree_chars):
                    yield pa.RecordBatch.from_pylist([build_tree(held)], schema=_TREE)
                    held, size = [], 0
                held.append((conv_id, [(t["role"], t["text"]) for t in turns]))
                size, last = size + more, root
        if held:
            yield pa.RecordBatch.from_pylist([build_tree(held)], schema=_TREE)

    columns = ["conv_id", "turns", "root", "chars"]
    total = large.agg(F.sum("all_chars")).first()[0]
    small = whole.join(large, "root", "left_anti") if total else whole
    trees = small.select(*columns).repartition("root").sortWithinPartitions("root").mapInArrow(run, _TREE_DDL)
    if not total:
        return trees
    # Sorted by their turns' hashes, conversations with a common beginning are neighbours, so a cut repeats one path only.
    order = ["root", "path", "conv_id"]
    split = whole.join(large, "root", "left_semi").withColumn(
        "path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    parts = min(-(-total // tree_chars), int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    split = split.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return trees.unionByName(split.select(*columns).mapInArrow(run, _TREE_DDL))


def conversation_digests(trees: DataFrame) -> DataFrame:
    """Read conversations back from their trees: one row of counts and checksums each.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss
    mask; ``formatted_chars`` counts the characters a conversation attends to in all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tree in batch.to_pylist():
                text, nodes = tree["text"], tree["nodes"]
                for leaf in tree["conversations"]:
                    node = nodes[leaf["node"]]
                    formatted = "".join(text[x["start"] : x["end"]] for x in [*node["attends"], node])
                    turns = read_turns(formatted)
                    learned, at = [], leaf["node"]
                    while at >= 0:
                        if nodes[at]["loss_end"] > nodes[at]["loss_start"]:
                            learned.append(unescape(text[nodes[at]["loss_start"] : nodes[at]["loss_end"]]))
                        at = nodes[at]["parent"]
                    loss = "".join(reversed(learned))
                    said = "".join(f"{role}\n{body}\n" for role, body in turns)
                    rows.append({"conv_id": leaf["conv_id"], "n_turns": len(turns),
                                 "turns_sha256": hashlib.sha256(said.encode()).hexdigest(), "loss_chars": len(loss),
                                 "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(), "formatted_chars": len(formatted)})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return trees.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                 "formatted_chars long")
