"""Small test corpora. All words, toxic terms and PII are synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = ["ba", "ke", "ti", "mo", "lu", "ran", "sé", "ño", "dü", "ph", "ol", "est"]
TOXIC_WORDS = ["grubnash", "vorlox", "snarfle", "quibbit"]


def generate_words(num_words, seed):
    """Generate synthetic words from random syllables; short words tend to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words, seed):
    """Generate a text of ``num_words`` words, grouped into sentences."""
    words = generate_words(num_words, seed)
    return " ".join(
        " ".join(words[n : n + 9]).capitalize() + "." for n in range(0, num_words, 9)
    )


def apply_random_edits(text, num_edits, seed):
    """Randomly replace, insert or delete words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_words(
            rng.randint(0, 1), rng.random()
        )
    return " ".join(words)


def insert_toxic_words(text, seed):
    """Insert one or two toxic words at random positions in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for toxic_word in rng.sample(TOXIC_WORDS, rng.randint(1, 2)):
        words.insert(rng.randrange(len(words)), toxic_word)
    return " ".join(words)


def make_edge_case_texts():
    """Return null, empty, blank, tiny, repeated, non-ASCII and very long texts."""
    return [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "x",
        "Two Words",
        "two  WORDS",
        "nul\x00byte and \u00a0hard\u2003spaces",
        "漢字だけの文。😀😀 É é",
        "repeat " * 400,
        "a" * 30_000,
        generate_text(20_000, "long"),
        None,
        "x",
    ]


def assign_doc_ids(texts):
    """Return (doc_id, text) rows with non-contiguous, unordered and sometimes negative ids."""
    return [((i * 7919) % 10_007 - 50, text) for i, text in enumerate(texts)]
