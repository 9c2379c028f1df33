"""Small document tables, made up for the tests."""

WORDS = ("harbour lantern gravel window copper meadow whistle garden ribbon timber saddle cotton "
         "marble candle bridge willow pepper anchor velvet kettle").split()


def prose(start: int, n: int) -> str:
    """``n`` words that follow no other text of the tests for a different ``start``."""
    return " ".join(f"{WORDS[(start * 7 + i * (start + 3)) % len(WORDS)]}{(start * 31 + i * i) % 97}" for i in range(n))


def documents(spark, rows, extra: bool = False):
    """Documents from (doc_id, text, lang); ``extra`` adds columns named like those of the operators."""
    docs = spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    if extra:
        for name in ("fp", "component_id", "item_id", "hash", "row_number", "fingerprint", "found_language", "node", "piece", "label"):
            docs = docs.selectExpr("*", f"'kept' AS {name}")
    return docs
