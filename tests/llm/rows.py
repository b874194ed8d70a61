"""Small document tables with odd rows, made up for the tests."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, content string, size string, digest string"
PROSE = {
    "en": "the river runs through the old town and people walk along it when the weather is good",
    "de": "der alte Mann geht über die Straße und kauft ein Brötchen für seine Frau und die Kinder",
    "fr": "la vieille dame était très contente de voir les élèves jouer près de la forêt après l'école",
}


def prose(lang: str, words: int, seed: int) -> str:
    """Random words of a language, in lines of up to 12."""
    pick = random.Random(f"{lang}{seed}")
    chosen = [pick.choice(PROSE[lang].split()) for _ in range(words)]
    return "\n".join(" ".join(chosen[k:k + 12]) for k in range(0, words, 12))


def odd_documents(spark, plain: int = 60):
    """Prose in three languages plus NULL, empty, blank, very long and copied texts, and columns that operators use themselves."""
    texts = [(n, prose(lang, 20 + 3 * n, n), lang, f"s{n % 3}") for n in range(plain) for lang in [list(PROSE)[n % 3]]]
    texts += [(100, None, None, None), (101, "", "en", "s1"), (102, " \t\n\x0b\x0c\r ", "en", None), (103, "12 34 !?", "de", "s2"),
              (104, prose("en", 9000, 104), "en", "s0"), (105, "x" * 20_000, None, "s0"), (106, "word", "en", "é"),
              (107, "a ▁ b\r\n\x00 日本語 𝒳", "en", "s0")]
    texts += [(200 + n, texts[1][1] + " " * n, "de", "s1") for n in range(12)]
    return spark.createDataFrame([(*t, "c", "s", "d") for t in texts], SCHEMA)


def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs) -> dict:
    return {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
