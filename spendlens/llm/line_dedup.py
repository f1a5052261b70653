"""Removing lines that repeat earlier ones, exactly or nearly, across all documents.

A line's tokens are its runs of five words (the whole line if it is shorter), ignoring case
and punctuation. A line goes if an earlier one (by document id, then line number) has the
same text or shares so many tokens that their Jaccard similarity is 0.8 or more.

Similar lines are found by an exact set-similarity join. Whatever order tokens are put in, two
similar lines share one among the first fifth of each (the prefix); with rare tokens first, few others do.

A first shuffle carries only hashes, many to a row. Its order is by length, since long words are rare; so no
text is read to count tokens. With three tokens more in each prefix, similar lines share four (or all that
they have in common); most lines of ordinary text share fewer with any other and take no further part. The
tokens of the others are counted, in a table of fixed size that orders tokens but never decides a match. These
lines meet at their prefix tokens, where length, the token's position and a parity bitmap of the tokens rule
out most pairs. Lines of a token that has very many are split by their exact number, so that no task holds all
of them. Where a line has many candidates at a token, it is first verified against a few of them and the
likeliest, and against all others only if those fail.

Blank lines always stay. Null texts stay null. Null ids come first. Rows with equal id and
text keep the same lines. Very long texts are read whole. An empty table gives an empty result. Other columns stay as
they are, but for one named ``removed_lines``, which is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.shingles import measured_runs, word_runs
from spendlens.session import written

WORDS = 5
#: log2 of the number of counters that tell how rare tokens are, and the parts that they are summed in.
COUNTERS, PARTS = 18, 64
#: Lines of one token that are compared in one group.
GROUP = 4000
#: Candidates of a line at one token that are verified in any case.
FEW = 4
#: Documents handled at once (few, so that their numbers stay in the processor's cache), and line hashes a task remembers to skip copies.
BATCH, SEEN = 20, 300_000
#: Tokens that a line must share with others to be compared, unless similar lines may have fewer in common.
SHARED = 4
#: log2 of the ranges of tokens that lines meet in, and the tokens or rows a task gathers before it sorts or compares them.
RANGES, HELD = 12, 2**18
#: Lines whose tokens are sorted at once: 12 bits tell them apart, 6 bits a token's rank, 46 bits the token.
CHUNK = 2**12

#: Characters that alone make a line blank.
ASCII_SPACE = " \t\n\x0b\f\r"

POSTING = "token long, line long, doc long, number int, size int, place int, even long, odd long"
PAIR = "token long, line long, near_line long, others long"


class Lines:
    """The lines of many texts with their tokens; copies that follow an earlier one are passed over."""

    def __init__(self) -> None:
        self.seen: dict[int, tuple[int, int]] = {}

    def read_all(self, batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
        """What ``read`` gives for the documents (``doc``, ``text``) of ``batches``, a few at a time."""
        for batch in batches:
            docs, texts = batch["doc"].tolist(), batch["text"].tolist()
            for at in range(0, len(docs), BATCH):
                yield self.read(docs[at : at + BATCH], texts[at : at + BATCH])

    def read(self, docs: list[int], texts: list[str | None]) -> tuple[np.ndarray, ...]:
        """The hash of each new line, its tokens, the line that each token belongs to, and each token's length."""
        if len(self.seen) > SEEN:
            self.seen.clear()
        keys, lines, last = [], [], (np.inf, 0)
        for doc, text in zip(docs, texts, strict=True):
            for number, line in enumerate((text or "").split("\n")):
                key = xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass"), 42)
                if (doc, number) < self.seen.get(key, last):
                    self.seen[key] = doc, number
                    keys.append(key)
                    lines.append(line)
        return np.array(keys, np.uint64).view(np.int64), *measured_runs(lines, WORDS)


def token_counts(lines: DataFrame) -> np.ndarray:
    """How many of the ``lines`` hold the tokens of each counter: a table of fixed size, summed on the cluster."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2**COUNTERS, np.int64)
        for batch in batches:
            np.add.at(total, _counter(word_runs(batch["words"].tolist(), WORDS)[0]), 1)
        yield pd.DataFrame({"part": range(PARTS), "counts": [x.tobytes() for x in np.split(total, PARTS)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"], strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        yield pd.DataFrame({"part": list(sums), "counts": [x.tobytes() for x in sums.values()]})

    schema = "part int, counts binary"
    parts = lines.select("words").mapInPandas(count, schema).repartition("part").mapInPandas(add, schema).collect()
    counts = np.zeros((PARTS, 2**COUNTERS // PARTS), np.int64)
    for row in parts:
        counts[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return counts.reshape(-1)


def _counter(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - COUNTERS)).view(np.int64)


class Prefixes:
    """The first tokens of up to ``CHUNK`` lines: enough of each that lines as similar as ``threshold`` share ``shared``.

    Each token's ``rank``, from 0 to 63, orders them. Lines that must have fewer in common (``least``) share all of those.
    """

    def __init__(self, hashes: np.ndarray, owner: np.ndarray, lines: int, rank: np.ndarray, threshold: float, shared: int = 1) -> None:
        # Line, rank and hash in one number, so that sorting it orders every line's tokens by rank.
        keys = owner.astype(np.uint64) << np.uint64(52) | rank.astype(np.uint64) << np.uint64(46) | hashes & np.uint64(2**46 - 1)
        keys.sort()
        keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
        self.all_owners, self.all_tokens = (keys >> np.uint64(52)).astype(int), keys & np.uint64(2**52 - 1)
        self.sizes = np.bincount(self.all_owners, minlength=lines)
        self.starts = np.cumsum(self.sizes) - self.sizes
        place = np.arange(len(keys)) - self.starts[self.all_owners]
        self.least = np.ceil(threshold * self.sizes - 1e-9)
        first = place < (self.sizes - self.least + shared)[self.all_owners]
        self.owner, self.tokens, self.place = self.all_owners[first], self.all_tokens[first].view(np.int64), place[first]

    def parities(self) -> tuple[np.ndarray, np.ndarray]:
        """For each line, 128 bits that say whether it has an odd number of the tokens that fall on each."""
        bits, upper = np.uint64(1) << (self.all_tokens & np.uint64(63)), (self.all_tokens & np.uint64(64)).astype(bool)
        even, odd = np.zeros((2, len(self.sizes)), np.int64)
        if (held := self.sizes > 0).any():
            even[held] = np.bitwise_xor.reduceat(bits * ~upper, self.starts[held]).view(np.int64)
            odd[held] = np.bitwise_xor.reduceat(bits * upper, self.starts[held]).view(np.int64)
        return even, odd


def rarities(counts: np.ndarray) -> np.ndarray:
    """Counts as numbers from 0 to 63, two for each doubling."""
    return np.minimum(2 * np.log2(1 + counts), 63).astype(np.uint8)


def shared_tokens(tokens: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Each line as often as it stands beside a different one with an equal token; ``SHARED`` times for an odd token, which is enough alone."""
    apart = (tokens[1:] == tokens[:-1]) & (lines[1:] != lines[:-1])
    shared = np.append(apart, False) | np.append(False, apart)
    return np.repeat(lines[shared], 1 + (SHARED - 1) * (tokens[shared] & 1))


def in_ranges(tokens: np.ndarray, lines: np.ndarray) -> pd.DataFrame:
    """A row for each range of tokens: each token once with a line that has it, and, by their own ranges, the lines found to share one."""
    order = np.argsort(tokens)
    tokens, lines = tokens[order], lines[order]
    found = np.sort(shared_tokens(tokens, lines).view(np.uint64))
    first = np.diff(tokens, prepend=-1) != 0
    tokens, lines = tokens[first], lines[first]
    ends = np.searchsorted(tokens >> (47 - RANGES), np.arange(2**RANGES + 1))
    found_ends = np.searchsorted(found >> np.uint64(64 - RANGES), np.arange(2**RANGES + 1, dtype=np.uint64))
    columns = {"tokens": (tokens, ends), "lines": (lines, ends), "found": (found, found_ends)}
    rows = pd.DataFrame({"range": range(2**RANGES), **{c: [x[a:b].tobytes() for a, b in zip(at, at[1:])] for c, (x, at) in columns.items()}})
    return rows[(np.diff(ends) > 0) | (np.diff(found_ends) > 0)]


def lines_in_company(texts: DataFrame, threshold: float) -> DataFrame:
    """Hashes of the lines that share ``SHARED`` prefix tokens with different lines, or any if similar lines may have fewer in common.

    Where several lines handled together share a token, they are found at once, and one of them stands for
    all: so a task sends a token once for all lines that it gathers, however many have it. A token may count
    twice then, which lets a few more lines through but loses none.
    """

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, lines, size = [], [], 0
        for line, hashes, owner, lengths in Lines().read_all(batches):
            for first in range(0, len(line), CHUNK):
                own = slice(*np.searchsorted(owner, [first, first + CHUNK]))
                some = line[first : first + CHUNK]
                found = Prefixes(hashes[own], owner[own] - first, len(some), 63 - np.minimum(lengths[own], 63), threshold, SHARED)
                # 46 bits of the token, and whether it is enough alone.
                tokens.append((found.tokens & (2**46 - 1)) << 1 | (found.least < SHARED)[found.owner])
                lines.append(some[found.owner])
                size += len(found.tokens)
            if size > HELD:
                yield in_ranges(np.concatenate(tokens), np.concatenate(lines))
                tokens, lines, size = [], [], 0
        if size:
            yield in_ranges(np.concatenate(tokens), np.concatenate(lines))

    def met(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, last = [], 0, None
        for row in (row for batch in batches for row in batch[["range", "tokens", "lines", "found"]].itertuples(index=False, name=None)):
            if size > HELD and row[0] != last:
                yield company(held)
                held, size = [], 0
            held.append(row[1:])
            size, last = size + (len(row[1]) + len(row[3])) // 8, row[0]
        if held:
            yield company(held)

    def company(rows: list[tuple[bytes, bytes, bytes]]) -> pd.DataFrame:
        tokens, lines, found = (np.frombuffer(b"".join(column), np.int64) for column in zip(*rows))
        order = np.lexsort([lines, tokens])
        tokens, lines = tokens[order], lines[order]
        new = (np.diff(tokens, prepend=-1) != 0) | (np.diff(lines, prepend=0) != 0)
        line, n = np.unique(np.concatenate([shared_tokens(tokens[new], lines[new]), found]), return_counts=True)
        return pd.DataFrame({"line": line, "n": n})

    rows = texts.mapInPandas(listed, "range int, tokens binary, lines binary, found binary")
    rows = rows.repartition("range").sortWithinPartitions("range").mapInPandas(met, "line long, n long")
    return rows.groupBy("line").agg(F.sum("n").alias("n")).where(F.col("n") >= SHARED).select("line")


def postings(lines: DataFrame, counts: np.ndarray, threshold: float) -> DataFrame:
    """One row per prefix token of each of the different ``lines``, with what the filters need."""

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                some = batch.iloc[at : at + CHUNK]
                tokens, owner = word_runs(some["words"].tolist(), WORDS)
                own = Prefixes(tokens, owner, len(some), counts[_counter(tokens)], threshold)
                even, odd = own.parities()
                places = {c: some[c].to_numpy()[own.owner] for c in ("line", "doc", "number")}
                yield pd.DataFrame({
                    "token": own.tokens, **places, "size": own.sizes[own.owner], "place": own.place, "even": even[own.owner], "odd": odd[own.owner],
                })

    return lines.mapInPandas(make, POSTING)


def split_common(lists: DataFrame) -> DataFrame:
    """Tokens of more than ``GROUP`` lines in several groups (``slot``), such that any two of their lines meet in one."""
    common = written(lists.groupBy("token").agg(F.count("*").alias("n")).where(F.col("n") > GROUP), "line_dedup")
    parts = F.expr(f"coalesce(n, 0) div {GROUP} + 1")
    slots = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: _slot(F.pmod("line", "parts"), other))
    split = lists.join(common, "token", "left").withColumn("parts", parts.cast("int"))
    return split.withColumn("slot", F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(slots))).drop("n", "parts")


def _slot(a: Column, b: Column) -> Column:
    high = F.greatest(a.cast("long"), b.cast("long"))
    return F.shiftright(high * (high + 1), 1) + F.least(a.cast("long"), b.cast("long"))


def likely_pairs(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Lines with a few earlier candidates and the likeliest (with all, if marked so) in each group of ``rows``, which are sorted."""
    token, slot, line, doc, number, size, place = (rows[c].to_numpy() for c in ("token", "slot", "line", "doc", "number", "size", "place"))
    even, odd = (rows[c].to_numpy().view(np.uint64) for c in ("even", "odd"))
    few = np.where(rows["every"], len(rows), FEW)
    best, near, others = np.full(len(rows), 2**30), np.zeros(len(rows), int), np.zeros(len(rows), int)
    found, at, lag = [], np.arange(len(rows)), 1
    while len(at := at[at + lag < len(rows)]) and len(at := at[(token[at] == token[at + lag]) & (slot[at] == slot[at + lag])]):
        a, b = at, at + lag
        total = size[a] + size[b]
        need = np.ceil(threshold / (1 + threshold) * total - 1e-9)
        fits = np.minimum(size[a] - place[a], size[b] - place[b]) >= need
        a, b, room = a[fits], b[fits], (total - 2 * need)[fits]
        apart = np.bitwise_count(even[a] ^ even[b]).astype(int) + np.bitwise_count(odd[a] ^ odd[b])
        fits = apart <= room
        a, b, apart = a[fits], b[fits], apart[fits]
        swap = (doc[a] > doc[b]) | ((doc[a] == doc[b]) & (number[a] > number[b]))
        for later, earlier, d in ((b[~swap], a[~swap], apart[~swap]), (a[swap], b[swap], apart[swap])):
            first = others[later] < few[later]
            found.append(np.stack([later[first], earlier[first]]))
            others[later] += 1
            closer = d < best[later]
            best[later[closer]], near[later[closer]] = d[closer], earlier[closer]
        lag += 1
    others = np.maximum(others - few, 0)
    many = np.flatnonzero(others)
    later, earlier = np.concatenate([*found, np.stack([many, near[many]])], axis=1)
    return pd.DataFrame({"token": token[later], "line": line[later], "near_line": line[earlier], "others": others[later]})


def candidates(lists: DataFrame, threshold: float) -> DataFrame:
    """Pairs to verify: a few for each line and token, and all for lines marked ``every``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size > HELD:
                rows = pa.Table.from_batches(held)
                some = rows.to_pandas()
                whole = int(np.argmax((some["token"] == some["token"].iloc[-1]) & (some["slot"] == some["slot"].iloc[-1])))
                yield pairs(some[:whole])
                held, size = rows[whole:].to_batches(), len(rows) - whole  # the last group may go on
        if held:
            yield pairs(pa.Table.from_batches(held).to_pandas())

    def pairs(rows: pd.DataFrame) -> pa.RecordBatch:
        return pa.RecordBatch.from_pandas(likely_pairs(rows, threshold), preserve_index=False)

    return lists.repartition("token", "slot").sortWithinPartitions("token", "slot", "line").mapInArrow(compare, PAIR)


def token_sets(lines: pd.Series) -> list[set[int]]:
    tokens, owner = word_runs(lines.tolist(), WORDS)
    return [set(own.tolist()) for own in np.split(tokens, np.searchsorted(owner, np.arange(1, len(lines))))]


def confirmed(pairs: DataFrame, lines: DataFrame, threshold: float) -> DataFrame:
    """Each pair once, with ``similar``: whether the texts of both lines reach the threshold."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        pairs = zip(token_sets(a), token_sets(b), strict=True)
        return pd.Series([len(x & y) >= threshold * len(x | y) - 1e-9 for x, y in pairs], dtype=bool)

    words = lines.select("line", "words")
    both = pairs.select("line", "near_line").distinct().join(words, "line").join(words.toDF("near_line", "near_words"), "near_line")
    return both.select("line", similar("words", "near_words").alias("similar"))


def near_repeats(texts: DataFrame, threshold: float) -> DataFrame:
    """Hashes (``line``) of the lines that are similar to an earlier, different one."""
    some = written(lines_in_company(texts, threshold), "line_dedup")
    lines = texts.select("doc", F.posexplode(F.split("text", "\n", -1)).alias("number", "words")).withColumn("line", F.xxhash64("words"))
    lines = lines.join(some, "line", "left_semi").groupBy("line").agg(F.min(F.struct("doc", "number")).alias("first"), F.first("words").alias("words"))
    lines = written(lines.select("line", "first.*", "words"), "line_dedup")
    counts = rarities(token_counts(lines))
    lists = split_common(written(postings(lines, counts, threshold), "line_dedup"))

    pairs = written(candidates(lists.withColumn("every", F.lit(False)), threshold), "line_dedup")
    repeats = written(confirmed(pairs, lines, threshold).where("similar").select("line").distinct(), "line_dedup")
    unsettled = written(pairs.where("others > 0").join(repeats, "line", "left_anti").select("line", "token").distinct(), "line_dedup")
    marked = unsettled.select("line").distinct().withColumn("every", F.lit(True))
    rest = lists.join(unsettled.select("token").distinct(), "token", "left_semi").join(marked, "line", "left")
    rest = candidates(rest.withColumn("every", F.coalesce("every", F.lit(False))), threshold).join(marked, "line", "left_semi")
    return repeats.union(confirmed(rest, lines, threshold).where("similar").select("line")).distinct()


def _number(id_col: str) -> Column:
    return F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated lines in the text, and with ``removed_lines``, their number."""
    texts = docs.select(_number(id_col).alias("doc"), F.col(text_col).alias("text"))
    # The text's hash first, in a step of its own: beside the lines it would be taken again for each of them.
    lines = texts.withColumn("version", F.xxhash64("text")).select("doc", "version", F.posexplode(F.split("text", "\n", -1)).alias("number", "words"))
    lines = lines.where(F.ltrim("words", F.lit(ASCII_SPACE)) != "").select(
        F.xxhash64("words").alias("line"), F.crc32("words").alias("check"), F.struct("doc", "version", "number").alias("first")
    )
    firsts = lines.groupBy("line", "check").agg(F.min("first").alias("first"))
    repeats = written(near_repeats(texts, threshold), "line_dedup")
    kept = firsts.join(repeats, "line", "left_anti").select("first.*")
    kept = kept.groupBy("doc", "version").agg(F.collect_set("number").alias("_kept"))
    keys = {"_doc": _number(id_col), "_version": F.xxhash64(F.col(text_col))}
    joined = docs.withColumns(keys).join(kept.withColumnsRenamed({"doc": "_doc", "version": "_version"}), ["_doc", "_version"], "left")
    result = joined.withColumn("_left", F.pandas_udf(without_others, "text string, removed int")(F.col(text_col), F.col("_kept")))
    return result.select(
        *(F.col("_left.text").alias(c) if c == text_col else F.col(c) for c in docs.columns if c != "removed_lines"),
        F.col("_left.removed").alias("removed_lines"),
    )


def without_others(texts: pd.Series, kept: pd.Series) -> pd.DataFrame:
    """Texts with only their blank lines and those whose numbers are in ``kept``, and how many went."""
    rows = []
    for text, numbers in zip(texts, kept, strict=True):
        lines, own = (text or "").split("\n"), set(() if numbers is None else numbers)
        left = [line for i, line in enumerate(lines) if i in own or not line.strip(ASCII_SPACE)]
        rows.append((None if text is None else "\n".join(left), len(lines) - len(left)))
    return pd.DataFrame(rows, columns=["text", "removed"])
