"""Compare the word use of the sources within each language.

A translate table lower-cases letters and blanks separators in one pass over a text's
bytes, so that splitting gives its terms.  One Counter per document then yields both
how often a term occurs and in how many documents.  From there on the work is sparse:
only terms that a source uses are rows, and what all other terms add to a comparison
follows from their number.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.operators.joins import settled

#: A language keeps the terms that at least so many of its documents hold.
LEAST_DOCUMENTS = 30
#: Shares are whole numbers of this many parts; every kept term counts as if seen SMOOTHING times more.
PARTS, SMOOTHING = 1_000_000_000, 5
TOP_TERMS = 50
#: Sources and terms that are compared at once.
SOURCE_BLOCK, TERM_BLOCK = 128, 1024
#: Distinct terms that a task counts before it hands them on, and bytes of a text that are split at once.
TERMS_HELD, SPLIT_BYTES = 200_000, 1 << 20

_LETTERS = {*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)}
TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in _LETTERS else 0x20 for b in range(256))


def count_terms(text: bytes) -> Counter[bytes]:
    """How often each term occurs: runs of ASCII letters and any other non-ASCII characters, with A-Z as a-z."""
    plain, found, at = text.translate(TERM_BYTES), Counter(), 0
    while at < len(plain):
        end = plain.find(b" ", at + SPLIT_BYTES)
        end = len(plain) if end < 0 else end
        found.update(plain[at:end].split())
        at = end
    return found


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Partial counts: lang, source, term, cnt (occurrences) and docs (documents), to be summed by the first three.

    Nulls count as empty strings.  Each (lang, source) also has a row with a null term, even without any text.
    """
    empty = lambda name, new: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(new)
    rows = docs.select(empty(lang, "lang"), empty(source, "source"), empty(text, "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cnt, n_docs, held = defaultdict(Counter), defaultdict(Counter), 0

        def counted() -> Iterator[pa.RecordBatch]:
            for (of, by), terms in cnt.items():
                names = [None, *(t.decode() for t in terms)]
                same = lambda value: pa.array([value] * len(names), pa.string())
                yield pa.RecordBatch.from_arrays([
                    same(of), same(by), pa.array(names, pa.string()), pa.array([0, *terms.values()], pa.int64()),
                    pa.array([0, *map(n_docs[of, by].__getitem__, terms)], pa.int64()),
                ], ["lang", "source", "term", "cnt", "docs"])
            cnt.clear(), n_docs.clear()

        for batch in batches:
            of, by, texts = batch.columns
            for group, whole in zip(zip(of.to_pylist(), by.to_pylist()), texts):
                terms, before = count_terms(whole.as_buffer().to_pybytes()), len(cnt[group])
                cnt[group].update(terms)
                n_docs[group].update(terms.keys())
                held += len(cnt[group]) - before
                if held > TERMS_HELD:
                    yield from counted()
                    held = 0
        yield from counted()

    return rows.mapInArrow(count, "lang string, source string, term string, cnt bigint, docs bigint")


def _share(cnt: str, total: str) -> Column:
    """The smoothed share of a count among all kept terms of its group, in exact whole parts."""
    return F.expr(f"1 + {PARTS} * cast({cnt} + {SMOOTHING} as decimal(20, 0)) div ({total} + {SMOOTHING} * n_terms)")


def _compare(cell: pa.Table) -> pa.Table:
    """What a block of terms adds to the difference of every pair (a < b) between two blocks of sources.

    A source without a row for a term has its share for unseen terms.  Each term counts for how much more the two
    sources differ in it than in a term that neither uses, so that those need no rows.
    """
    value = lambda name: cell.column(name).to_numpy()
    term = cell.column("term").combine_chunks().dictionary_encode()
    seen = term.is_valid().to_numpy(zero_copy_only=False)
    sources, first, source = np.unique(value("source_no"), return_index=True, return_inverse=True)
    unseen = value("unseen")[first]
    shares = np.repeat(unseen[:, None], len(term.dictionary), axis=1)
    shares[source[seen], term.indices.drop_null().to_numpy()] = value("share")[seen]
    low, high = (value("own")[first] == cell.column(c)[0].as_py() for c in ("low", "high"))
    a, b, more = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in np.flatnonzero(low):
        others = np.flatnonzero(high & (sources > sources[i]))
        a.append(np.full(len(others), sources[i]))
        b.append(sources[others])
        more.append((np.abs(shares[others] - shares[i]) - np.abs(unseen[others] - unseen[i])[:, None]).sum(axis=1))
    lang = pa.array([cell.column("lang")[0].as_py()] * sum(map(len, a)), pa.string())
    return pa.Table.from_arrays([lang, *(pa.array(np.concatenate(c), pa.int64()) for c in (a, b, more))], ["lang", "a", "b", "more"])


def _pairs(used: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item (another source of the language) and value, the sum of their differences over all kept terms."""
    blocks = F.ceil(F.col("n_terms") / TERM_BLOCK).cast("int")
    rows = used.select("lang", "source_no", "term", "share", "unseen", "n_sources", F.pmod(F.hash("term"), blocks).alias("terms"))
    # Every block of terms also needs the sources that use none of them.
    every = groups.where("n_terms > 0").select(
        "lang", "source_no", F.lit(None).cast("string").alias("term"), F.col("unseen").alias("share"), "unseen", "n_sources",
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("terms"),
    )
    block = lambda number: F.floor(number / SOURCE_BLOCK).cast("int")
    met = rows.union(every).withColumn("own", block(F.col("source_no")))
    met = met.withColumn("met", F.explode(F.sequence(F.lit(0), block(F.col("n_sources") - 1))))
    cells = met.withColumn("low", F.least("own", "met")).withColumn("high", F.greatest("own", "met"))
    more = cells.groupBy("lang", "low", "high", "terms").applyInArrow(_compare, "lang string, a bigint, b bigint, more bigint")
    more = more.groupBy("lang", "a", "b").agg(F.sum("more").alias("more"))
    one = groups.select("lang", "source", F.col("source_no").alias("one"), "unseen", "n_terms")
    other = groups.select("lang", F.col("source").alias("item"), F.col("source_no").alias("other"), F.col("unseen").alias("other_unseen"))
    both = one.join(other, "lang").where("one <> other").withColumn("a", F.least("one", "other")).withColumn("b", F.greatest("one", "other"))
    value = F.col("n_terms") * F.abs(F.col("unseen") - F.col("other_unseen")) + F.col("more")
    return both.join(more, ["lang", "a", "b"], "left").select("lang", "source", "item", F.coalesce(value, F.lit(0)).alias("value"))


def source_divergence(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
    least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS,
) -> DataFrame:
    """How the word use of each source differs from that of the language's other sources, and in which terms most.

    A language keeps the terms that at least least_documents of its documents hold.  Each source, and the language as a
    whole, gives every kept term a smoothed share in billionths.  Rows: lang, source, part, item, value, rank.
    Part `pair` has each other source of the language, with the sum of all differences in share (0 without kept
    terms).  Part `term` has the top_terms terms that the source uses more than the language does, with the
    difference.  Ranks go by value, then by item in byte order.

    Nulls count as empty strings, and every source of a language has its pairs, even without any text.  A repeated
    row counts each time.  An empty table gives no rows.
    """
    counts = settled(term_counts(docs, text, lang, source).groupBy("lang", "source", "term").agg(
        F.sum("cnt").alias("cnt"), F.sum("docs").alias("docs")
    ))
    terms = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("cnt").alias("lang_cnt"))
    terms = settled(terms.where(F.col("docs") >= least_documents).drop("docs"))
    used = settled(counts.drop("docs").join(terms, ["lang", "term"]))
    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_cnt").alias("lang_total"))
    groups = counts.where("term is null").select("lang", "source")
    groups = groups.join(used.groupBy("lang", "source").agg(F.sum("cnt").alias("total")), ["lang", "source"], "left")
    groups = groups.join(langs, "lang", "left").fillna(0, ["total", "n_terms", "lang_total"])
    within = Window.partitionBy("lang")
    groups = settled(
        groups.withColumn("source_no", F.row_number().over(within.orderBy("source")).cast("bigint") - 1)
        .withColumn("n_sources", F.count("*").over(within))
        .withColumn("unseen", F.when(F.col("n_terms") > 0, _share("0", "total")))
    )
    used = used.join(groups, ["lang", "source"]).withColumn("share", _share("cnt", "total"))
    more = (F.col("share") - _share("lang_cnt", "lang_total")).alias("value")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def part(name: str, rows: DataFrame) -> DataFrame:
        rank = F.row_number().over(ranked).alias("rank")
        return rows.select("lang", "source", F.lit(name).alias("part"), "item", "value", rank)

    over = used.select("lang", "source", F.col("term").alias("item"), more).where("value > 0")
    return part("pair", _pairs(used, groups)).union(part("term", over).where(F.col("rank") <= top_terms))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word use of all sources of the documents table, compared within each language."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
