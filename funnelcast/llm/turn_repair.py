"""Repairs the turn order of conversations with the cheapest edits.

A sound conversation reads ``system? (user assistant)*``; a system turn alone is
none. Every turn is kept, given another role or deleted, and empty turns may be
inserted. Costs are in ``DELETE``, ``INSERT``, ``KEEP``, ``REROLE`` and ``CUT_SHORT``.
Blank and repeated turns must go. The audit of a conversation spells its edits in
order, one letter each; among the cheapest repairs the one with the alphabetically
least audit is taken.

1. All turns are sorted once, by conversation and turn. Runs of up to PIECE turns
   of one conversation form a piece, held as one byte a turn. The texts stay behind.
2. Per piece, a dynamic program finds the least cost from each state before it to
   each state after it. These small tables add up along a conversation and tell each
   piece what every way of leaving it will still cost. So a conversation of any
   length is spread over many tasks.
3. Per piece, the cheapest edits form a graph over (turn, state) nodes. The roles that
   may follow a state are fixed, so a node has at most one cheapest edit per letter
   and the least letter points to one next node. Doubling these pointers ranks the
   nodes by the first 1, 2, 4, ... letters of their audits. Nodes of equal final rank
   spell the same audit, which is read through the doubled pointers once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from funnelcast.workspace import checkpoint_dir

WHITE = r"\x20\x09-\x0D"
DELETE, INSERT, KEEP, REROLE = 2, 5, 0, 1
CUT_SHORT = 5  # on top, for a turn that stays though its text breaks off
LETTERS = np.frombuffer(b"DIKR", np.uint8)  # in the order in which ties are settled
PIECE = 500

# What a conversation ends with so far: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = np.array([USER, USER, ASSISTANT, USER])  # the role of a turn inserted or given another role there
AT_END = [0, 2 * INSERT, INSERT, 0]  # what completing the last pair costs
OTHER_ROLE = 0
SOUND, BLANK, REPEATED, TRUNCATED = range(4)
FAR = 1 << 40


def _turn_code(repeated: Column) -> Column:
    """Role (0 other, 1 system, 2 user, 3 assistant) plus four times the first fault."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER_ROLE)
    fault = (F.when(~F.col("text").rlike(f"[^{WHITE}]"), BLANK).when(repeated, REPEATED)
             .when(~F.col("text").rlike(rf"[.!?][{WHITE}]*\z"), TRUNCATED).otherwise(SOUND))
    return role + 4 * fault


def ordered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, code and ``at``, which numbers all turns in order of conversation and turn."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"),
                        F.monotonically_increasing_id().alias("row")).checkpoint()
    firsts = rows.groupBy("conv_id", F.sha2(F.concat("role", F.lit("\0"), "text"), 256).alias("said")).agg(
        F.min(F.struct("turn", "row")).alias("first")).select(F.col("first.row").alias("row"), F.lit(True).alias("new"))
    return rows.join(firsts, "row", "left").withColumn("code", _turn_code(F.col("new").isNull())).orderBy(
        "conv_id", F.asc_nulls_first("turn"), "role", "text", "row").select(
        "conv_id", "turn", "role", "text", "code", F.monotonically_increasing_id().alias("at")).checkpoint()


def _edit_costs(code: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Costs [letter, ..., state] of treating a turn by each edit but an insertion, given the costs that follow it."""
    role, fault = (code & 3)[..., None], (code >> 2)[..., None]
    must_go = (fault == BLANK) | (fault == REPEATED)
    stay = np.where(must_go, FAR, CUT_SHORT * (fault == TRUNCATED))
    state = np.arange(4)
    fits = np.where(role == SYSTEM, state == NOTHING, (role != OTHER_ROLE) & (FOLLOWS == role))
    kept = np.where(fits, np.take_along_axis(after, np.broadcast_to(role, after.shape), -1), FAR)
    return np.stack([DELETE + after, np.full_like(after, FAR), KEEP + stay + kept, REROLE + stay + after[..., FOLLOWS]])


def cost_layers(codes: np.ndarray, ends: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Least cost [turn, ..., state] from before each turn to the end of its piece.

    ``ends`` tells where each piece ends, ``after`` [piece, ..., state] what follows it.
    All pieces are worked through side by side, from their last turn to their first.
    """
    sizes = np.diff(np.r_[0, ends])
    layers = np.empty((len(codes), *after.shape[1:]), np.int64)
    now = after.copy()
    for step in range(int(sizes.max(initial=0))):
        live = np.flatnonzero(sizes > step)
        row = ends[live] - 1 - step
        code = codes[row].reshape(-1, *[1] * (after.ndim - 2))
        cost = _edit_costs(code, now[live]).min(0)
        pair = np.minimum(cost[..., [USER, ASSISTANT]], INSERT + cost[..., [ASSISTANT, USER]])
        cost[..., [USER, ASSISTANT]] = pair
        cost[..., :USER] = np.minimum(cost[..., :USER], INSERT + pair[..., :1])
        now[live] = layers[row] = cost
    return layers


def least_audits(codes: np.ndarray, ends: np.ndarray, after: np.ndarray) -> tuple[list[list[bytes]], np.ndarray]:
    """Per piece and state before it: the least audit among the cheapest, and the state it leaves."""
    pieces = len(ends)
    owner = np.repeat(np.arange(pieces), np.diff(np.r_[0, ends]))
    cost = cost_layers(codes, ends, after)
    # Nodes are (turn, state), then (end of piece, state).
    following = np.where(np.arange(len(codes)) + 1 == ends[owner], len(codes) + owner, np.arange(len(codes)) + 1)
    edits = _edit_costs(codes, np.concatenate([cost, after])[following])
    edits[1] = INSERT + cost[:, FOLLOWS]
    letter = (edits == cost).argmax(0)
    role = np.broadcast_to((codes & 3)[:, None], letter.shape)
    state = np.choose(letter, [np.arange(4), FOLLOWS, role, FOLLOWS])
    layer = np.where(letter == 1, np.arange(len(codes))[:, None], following[:, None])
    last = 4 * len(codes)
    jumps = [np.r_[(4 * layer + state).ravel(), np.arange(last, last + 4 * pieces)]]
    rank = np.r_[letter.ravel() + 1, np.zeros(4 * pieces, np.int64)]
    length = (rank > 0).astype(np.int64)
    while (jumps[-1] < last).any():
        jump = jumps[-1]
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        length = length + length[jump]
        jumps.append(jump[jump])
    start = (4 * np.r_[0, ends[:-1]][:, None] + np.arange(4)).ravel()
    _, kind, which = np.unique(rank[start], return_index=True, return_inverse=True)
    node, sizes = start[kind], length[start[kind]]
    steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    node = np.repeat(node, sizes)
    for level, jump in enumerate(jumps):
        far = np.flatnonzero(steps >> level & 1)
        node[far] = jump[node[far]]
    spelled = LETTERS[letter.ravel()[node]].tobytes()
    audits = [spelled[end - size:end] for end, size in zip(np.cumsum(sizes).tolist(), sizes.tolist())]
    grid = which.reshape(pieces, 4).tolist()
    return [[audits[i] for i in row] for row in grid], (jumps[-1][start] % 4).reshape(pieces, 4)


def _pieces(ordered: DataFrame, piece: int) -> DataFrame:
    """conv_id, at (of the first turn), codes (a byte a turn) and costs [state before][state after]."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes = batch["code"].to_numpy().astype(np.int64)
            conv = pc.fill_null(batch["conv_id"].dictionary_encode().indices, -1).to_numpy()
            first = np.flatnonzero(np.r_[True, conv[1:] != conv[:-1]])
            sizes = np.diff(np.r_[first, len(codes)])
            starts = np.concatenate([np.arange(a, a + n, piece) for a, n in zip(first.tolist(), sizes.tolist())])
            ends = np.r_[starts[1:], len(codes)]
            after = np.broadcast_to(np.where(np.eye(4, dtype=bool), 0, FAR), (len(ends), 4, 4))
            costs = cost_layers(codes, ends, after)[starts].transpose(0, 2, 1)
            raw = codes.astype(np.uint8).tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"].take(pa.array(starts)), batch["at"].take(pa.array(starts)),
                 pa.array([raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                 pa.array(np.minimum(costs, FAR).tolist(), pa.list_(pa.list_(pa.int64())))],
                ["conv_id", "at", "codes", "costs"])

    kind = ordered.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "at", "code").mapInArrow(
        cut, f"conv_id {kind}, at long, codes binary, costs array<array<long>>")


def _audits(pieces: DataFrame) -> DataFrame:
    """conv_id, at, codes, before, audit, cost and illegal per piece: the repair of the whole conversation, cut in pieces."""
    rows = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "codes", "costs"))).alias("pieces"))
    end = F.array(*(F.lit(c).cast("long") for c in AT_END))
    # Costs still to come before each piece and, last, after all of them.
    ahead = F.aggregate(F.reverse("pieces"), F.array(end), lambda found, piece: F.concat(F.array(F.transform(
        piece["costs"], lambda row: F.array_min(F.zip_with(row, found[0], lambda a, b: a + b)))), found))
    each = rows.withColumn("ahead", ahead).select("conv_id", "pieces", "ahead", F.posexplode("pieces").alias("i", "piece"))
    each = each.select("conv_id", "piece.at", "piece.codes", F.col("ahead")[F.col("i") + 1].alias("after"),
                       F.when(F.col("i") == 0, F.col("ahead")[0][NOTHING]).otherwise(0).alias("cost"),
                       F.get("pieces", F.col("i") - 1)["codes"].substr(F.lit(-1), F.lit(1)).alias("last"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            raw = batch["codes"].to_pylist()
            ends = np.cumsum([len(r) for r in raw])
            codes = np.frombuffer(b"".join(raw), np.uint8).astype(np.int64)
            audits, leaves = least_audits(codes, ends, np.array(batch["after"].to_pylist(), np.int64))
            role = codes & 3
            previous = np.r_[0, role[:-1]]
            starts = np.r_[0, ends[:-1]]
            before = batch["last"].to_pylist()
            previous[starts] = [b[0] & 3 if b else 0 for b in before]
            wrong = (previous == OTHER_ROLE) | (FOLLOWS[previous] != role)
            wrong[starts] &= [bool(b) for b in before]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in ("conv_id", "at", "codes", "cost")),
                 pa.array([[a.decode() for a in row] for row in audits], pa.list_(pa.string())),
                 pa.array(leaves.tolist(), pa.list_(pa.int32())),
                 pa.array(np.add.reduceat(wrong.astype(np.int64), starts))],
                ["conv_id", "at", "codes", "cost", "audits", "leaves", "illegal"])

    kind = pieces.schema["conv_id"].dataType.simpleString()
    solved = each.mapInArrow(solve, f"conv_id {kind}, at long, codes binary, cost long, audits array<string>, "
                                    "leaves array<int>, illegal long")
    chained = solved.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "at", "codes", "cost", "audits", "leaves", "illegal"))).alias("pieces"))
    # The state before each piece follows from the one before it.
    before = F.aggregate("pieces", F.array(F.lit(NOTHING)), lambda found, piece: F.concat(
        found, F.array(piece["leaves"][F.element_at(found, -1)])))
    each = chained.withColumn("before", before).select(
        "conv_id", "before", F.size("pieces").alias("n"), F.posexplode("pieces").alias("i", "piece"))
    completed = F.when(F.col("i") + 1 < F.col("n"), "").otherwise(
        F.element_at(F.array(*map(F.lit, ("", "II", "I", ""))), F.element_at("before", -1) + 1))
    return each.select("conv_id", "piece.at", "piece.codes", F.col("before")[F.col("i")].alias("before"),
                       F.concat(F.col("piece.audits")[F.col("before")[F.col("i")]], completed).alias("audit"),
                       "piece.cost", "piece.illegal")


def _edited_turns(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    def roles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, (at, codes, state, audit) in enumerate(zip(*(batch[n].to_pylist() for n in ("at", "codes", "before", "audit")))):
                turn = 0
                for step, edit in enumerate(audit):
                    new = None
                    if edit == "K":
                        state = codes[turn] & 3
                    elif edit != "D":
                        state = int(FOLLOWS[state])
                        new = "user" if state == USER else "assistant"
                    out.append((i, at, step, edit, None if edit == "I" else at + turn, new))
                    turn += edit != "I"
            if out:
                row, *rest = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch["conv_id"].take(pa.array(row)), *(pa.array(x, t) for x, t in zip(rest, kinds))],
                    ["conv_id", "piece", "step", "edit", "at", "new"])

    kinds = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.string()]
    kind = audits.schema["conv_id"].dataType.simpleString()
    edits = audits.select("conv_id", "at", "codes", "before", "audit").mapInArrow(
        roles, f"conv_id {kind}, piece long, step int, edit string, at long, new string")
    texts = ordered.select("at", "role", "text")
    return edits.join(texts, "at", "left").select("conv_id", "piece", "step", "edit", F.coalesce("new", "role").alias("role"),
                                                  F.coalesce("text", F.lit("")).alias("text"))


def repair_conversations(turns: DataFrame, piece: int = PIECE) -> DataFrame:
    """conv_id, piece, step, edit, role, text: every turn of ``turns`` (conv_id, turn, role, text) with its edit.

    (piece, step) is its place in the conversation. ``edit`` is K (kept), R (given
    another role), I (inserted, with an empty text) or D; turns with D are to go.

    Turns are taken by number, NULL first; equal numbers are ordered by role and
    text. NULL roles and texts count as empty. Turns with a NULL conv_id are one
    conversation. Other columns are ignored, and an empty table gives no rows.
    """
    checkpoint_dir(turns.sparkSession)
    ordered = ordered_turns(turns)
    return _edited_turns(ordered, _audits(_pieces(ordered, piece)))


def _text_digests(turns: DataFrame) -> DataFrame:
    """conv_id, repaired_sha256: a hash of each conversation's remaining turns, read in order, never held whole."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running, current, begun = hashlib.sha256(), None, False
        done: list[tuple] = []
        for batch in batches:
            for conv, role, text in zip(*(batch[n].to_pylist() for n in ("conv_id", "role", "text"))):
                if begun and conv != current:
                    done.append((current, running.hexdigest()))
                    begun = False
                if not begun:
                    running, current = hashlib.sha256(), conv
                running.update((("\n" if begun else "") + f"{role}:{text}").encode())
                begun = True
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), kinds)], names)
                done = []
        if begun:
            yield pa.RecordBatch.from_arrays([pa.array([current], kinds[0]), pa.array([running.hexdigest()])], names)

    names = ["conv_id", "repaired_sha256"]
    kinds = [to_arrow_type(turns.schema["conv_id"].dataType), pa.string()]
    return turns.where("edit != 'D'").repartition("conv_id").sortWithinPartitions("conv_id", "piece", "step").select(
        "conv_id", "role", "text").mapInArrow(
        digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_report(turns: DataFrame, piece: int = PIECE) -> DataFrame:
    """Faults, cost and audit of each conversation, and a digest of its repaired turns.

    ``gaps`` counts the missing turn numbers, ``illegal`` neighbouring turns whose
    roles may not follow each other; ``blank``, ``duplicate`` and ``truncated`` count
    turns by their first fault. See :func:`repair_conversations` for odd rows.
    """
    checkpoint_dir(turns.sparkSession)
    ordered = ordered_turns(turns)
    audits = _audits(_pieces(ordered, piece)).checkpoint()
    fault = F.shiftright("code", 2)
    faults = ordered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(fault == kind).alias(name)
          for name, kind in (("blank", BLANK), ("duplicate", REPEATED), ("truncated", TRUNCATED))))
    repairs = audits.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.sort_array(F.collect_list(F.struct("at", "audit")))["audit"], "").alias("audit"))
    parts = faults.unionByName(repairs, allowMissingColumns=True).unionByName(
        _text_digests(_edited_turns(ordered, audits)), allowMissingColumns=True)
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    return parts.groupBy("conv_id").agg(*(F.max(n).alias(n) for n in columns), F.coalesce(
        F.max("repaired_sha256"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
