"""Small document tables that the tests make up, with odd rows among them."""

from __future__ import annotations

import random

WORDS = "the of and to in harbour lantern copper meadow winter signal orchard velvet granite ribbon castle river engine".split()


def prose(seed: int, n: int) -> str:
    """Invented text of n words, with a newline now and then."""
    r = random.Random(seed)
    return "".join(r.choice(WORDS) + r.choice([" ", " ", " ", ", ", ".\n"]) for _ in range(n))


ODD = [None, "", " \n\t", "one", "Ünï çødé 漢字 😀", "x" * 5000, prose(1, 4000)]


def docs(spark, texts: list[str | None]):
    """Documents with an id, a text and columns whose names the operators use themselves."""
    rows = [(i, t, "en", "made up", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, found string, n_words string, id bigint")


def folder(spark, path, documents, **tables) -> str:
    """Write a folder of tables as the jobs read it."""
    for name, table in {"documents": documents, **tables}.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def by_id(table) -> dict:
    return {row.doc_id: row for row in table.collect()}
