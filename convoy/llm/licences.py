"""Files that are the text of a known licence, whatever their layout.

Both the known texts and the files are brought to one canonical form: lower
case, no copyright notices, no punctuation, one spelling of words that have two,
and single spaces. Equal forms have equal digests, so a file is recognised by
joining on the digest of its whole text.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.llm.tables import text_of

# Words that licence texts spell in two ways, and the form taken for both.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "copyright holder": "copyright owner",
    "favour": "favor",
    "fulfil": "fulfill",
    "licence": "license",
    "licenced": "licensed",
    "licencee": "licensee",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "programme": "program",
    "recognised": "recognized",
    "sub license": "sublicense",
}


# A copyright notice ends with its paragraph, or where the licence itself begins.
NOTICE = (r"(?s)(?:\bcopyright\s+(?:\(c\)|©|[0-9<\[{])|(?:\(c\)|©)\s*[0-9<\[{])"
          r".*?(?=\n[^\S\n]*\n|\b(?:all\s+rights\s+reserved|everyone|licensed|permission|redistribution|this)\b|\z)")


def canonical(text: Column) -> Column:
    """The canonical form of a licence text; empty if only notices and punctuation are left."""
    out = F.lower(text)
    out = F.regexp_replace(out, NOTICE, " ")
    out = F.regexp_replace(out, r"all\s+rights\s+reserved", " ")
    out = F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]++", " "))
    for other, chosen in SPELLINGS.items():
        out = F.regexp_replace(out, rf"\b{other}(?=s?\b)", chosen)
    return out


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence`` and ``text`` of the licences that come with this library."""
    folder = Path(__file__).parent / "licence_texts"
    return spark.createDataFrame([(p.stem, p.read_text(encoding="utf-8")) for p in sorted(folder.glob("*.txt"))],
                                 "licence string, text string")


def with_licence(files: DataFrame, known: DataFrame) -> DataFrame:
    """``files`` with ``text_digest`` and ``licence``, null where the text is none of the known.

    Missing texts, and texts of which the canonical form is empty, have no
    licence. Of known licences with the same canonical form, the first by name
    is given. Repeated rows get equal results. An empty table on either side
    gives empty results or no licences. Columns named as the new ones are replaced.
    """
    digest = lambda text: F.sha2(canonical(text), 256)
    names = (known.where(canonical(text_of()) != "").groupBy(digest(text_of()).alias("text_digest"))
             .agg(F.min("licence").alias("licence")))
    return (files.drop("text_digest", "licence").withColumn("text_digest", digest(text_of()))
            .join(names, "text_digest", "left")
            .select(*[c for c in files.columns if c not in ("text_digest", "licence")], "text_digest", "licence"))
