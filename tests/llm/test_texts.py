import random
import re
from collections import Counter

from pyspark.sql import functions as F

from convoy.llm import private_data, quality

BLANK = r"[\x20\x09-\x0D]+"
# The plain patterns, without what makes the library's ones fast.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_counts(text):
    words = [w for w in re.split(BLANK, text or "") if w]
    lines = [x for x in (text or "").split("\n") if re.sub(BLANK, "", x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    covered = {j for i, run in enumerate(runs) if often[run] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                    "card": lambda: 16 <= len(digits) <= 19 and luhn(digits),
                    "phone": lambda: 8 <= len(digits) <= 15}[kind]():
                yield kind, m.start(), m.end()


def test_counts_equal_plain_ones(spark, odd_docs):
    texts = [r["text"] for r in odd_docs.collect()] + ["a b c d e f g h " * 3 + "# $x\n\n#\n#"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality.with_text_counts(docs).collect():
        assert tuple(r[c] for c in quality.COUNTS) == plain_counts(texts[r["doc_id"]])


def test_outliers_are_rejected_and_clean_texts_kept(spark):
    rng = random.Random(4)
    words = ["river", "stone", "walks", "under", "a", "cloudy", "evening", "sky", "with", "friends"]
    clean = [" ".join(rng.choice(words) + rng.choice(words) for _ in range(60 + i % 90)) for i in range(200)]
    junk = [" ".join(f"{w}$$$%%%" for w in clean[i].split()) for i in range(8)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(clean + junk + ["too short"])],
                                 "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"] for r in quality.with_verdict(quality.with_text_counts(docs)).where("kept").collect()}
    assert kept == set(range(200))


def test_verdicts_of_odd_and_empty_tables(odd_docs, no_docs):
    judged = quality.with_verdict(quality.with_text_counts(odd_docs))
    assert judged.count() == odd_docs.count() and judged.where("kept is null").count() == 0
    assert quality.with_verdict(quality.with_text_counts(no_docs)).count() == 0


def test_private_data_equals_plain_search(spark, odd_docs, no_docs):
    # All addresses and numbers are made up for the test.
    texts = ["a@b.com_x@y.org q@q.q.q@z.z", None, "", "1.2.3.4.5.6.7.8 256.1.1.1 007.000.1.1", "1" * 3000,
             "+12.34.56.78 910 é😀 a@b.co 4111 1111 1111 1111-4111111111111111", "+1 (234) 555-6789." * 1500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in private_data.with_private_data(docs).collect():
        assert [(s["kind"], s["start"], s["end"]) for s in r["spans"]] == list(plain_spans(texts[r["doc_id"]]))
    assert private_data.with_private_data(odd_docs).count() == odd_docs.count()
    assert private_data.with_private_data(no_docs).count() == 0


def test_words_that_disclose_an_address_are_masked(spark):
    filler = [f"{a} and {b} sent a letter from the market about it on {w} day {i}" for i, (a, b, w) in enumerate(
        (x, y, z) for x in ("Ann", "Ben", "Cem", "Dee") for y in ("Eve", "Fay", "Gus", "Hal") for z in ("one", "two", "old", "new", "last") * 4)]
    # A made-up person whose unusual name always stands beside one made-up address.
    person = [f"a letter {w} from Zebulon on zq@mail.example.com about it on {w} day" for w in ("one", "two", "old", "new", "last")]
    docs = spark.createDataFrame(list(enumerate(filler + person)), "doc_id long, text string")
    masked = private_data.sanitised(private_data.with_private_data(docs)).orderBy("doc_id").collect()
    assert [r["text"] for r in masked[:len(filler)]] == filler
    for r in masked[len(filler):]:
        assert "Zebulon" not in r["text"] and "[EMAIL]" in r["text"] and "letter" in r["text"]


def test_a_surname_far_from_the_address_is_masked(spark):
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice(["the", "a", "letter", "market", "came", "went", "old", "day"]) for _ in range(n))
    # A made-up person: the address spells the name, which stands two paragraphs before it.
    own = f"Dear Mr Zebulon,\n\n{prose(150)} unheard {prose(50)}\n\n{prose(9)} zebulon.7@mail.example.com {prose(9)}"
    docs = spark.createDataFrame([(i, prose(200)) for i in range(50)] + [(99, own)], "doc_id long, text string")
    text = private_data.sanitised(private_data.with_private_data(docs)).where("doc_id = 99").first()["text"]
    assert "ebulon" not in text and "unheard" in text and text.count("market") == own.count("market")


def test_places_of_matches_in_many_chunks(spark):
    text = "ab1 " * 2500
    row = spark.createDataFrame([(text,)], "text string").select(private_data.matches(F.col("text"), "[0-9]").alias("m")).first()
    assert [m["start"] for m in row["m"]] == list(range(2, 10_000, 4))
