"""Small synthetic corpora for tests."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for each synthetic language. Some are shared between languages.
SYLLABLES = {
    "aa": "ka ki ku ma mi na no ra ro ta".split(),
    "bb": "sch ung ein ber ö ü ge lich ta en".split(),
    "cc": "eau oi é è que ment ou ai ra le".split(),
    "dd": "th ing wh sh ea nd ly er en no".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "a",
    "One two",
    "It's  they'RE\u00a0x\u2003y\x1cz\x85 \n\n  end  ",
    "İstanbul ΟΔΟΣ ß ǅ e\u0301 \u0301x ﬁ Ⅷ ½",
    "日本語のテキスト 😀👍🏽 \x00\x7f \ufffd\U0010ffff",
    "12345 3.14 -- <|endoftext|> x<|startoftext|>y",
    "a" * 3001,
    "ab " * 2000,
    " " * 700 + "x",
]


def prose(seed, words=200, lang="dd"):
    rng = random.Random(f"{lang} {seed}")
    random_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", ",", ".", ".\n"]) for word in random_words
    )


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
