"""Generate weak labels for host reputation when a crawl has no reviewed labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, regexp_count, regexp_replace

# Matches boilerplate elements with their contents, HTML comments, and all remaining tags.
_BOILERPLATE_PATTERN = (
    r"(?is)<(head|script|style|nav|header|footer|aside)\b.*?(?:</\1\s*>|\z)"
    r"|<!--.*?(?:-->|\z)|<[^<>]*+>"
)


def label_pages(
    pages: DataFrame, *, min_words: int = 50, max_symbols_per_word: float = 0.3
) -> DataFrame:
    """Add a ``bad`` flag for pages with too few words or a high symbol-to-word ratio.

    Content is extracted from the full ``html``. Neither the URL nor any word list is used, so a
    host's name cannot leak into its labels. Null HTML gets a null label, and empty HTML is flagged.
    Rows are labeled independently, so duplicate rows get the same label and empty input gives
    empty output. An existing ``bad`` column is overwritten.
    """
    content = regexp_replace("html", _BOILERPLATE_PATTERN, " ")
    num_words, num_symbols = (
        regexp_count(content, lit(pattern)) for pattern in (r"\S+", r"[!#$%*|]")
    )
    return pages.withColumn(
        "bad",
        (num_symbols > max_symbols_per_word * num_words) | (num_words < min_words),
    )
