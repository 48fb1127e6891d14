"""Line-first text cleaning: drop bad lines, then reject documents that lose too much text."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmap.llm.expressions import WORD, let, words

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_LOST = 0.5
# A line with fewer words needs a sentence's end to count as text.
SHORT_LINE_WORDS = 8
# Phrases of site furniture; a short line that holds one, or a line half filled by them, is no text of its own.
BOILERPLATE = (
    # English
    "all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "click here", "read more", "sign up", "log in", "subscribe to", "enable javascript", "skip to content",
    "licensed under", "powered by",
    # French
    "tous droits réservés", "accepter les cookies", "politique de confidentialité", "conditions d'utilisation",
    "mentions légales", "cliquez ici", "lire la suite", "se connecter", "aller au contenu",
    # German
    "alle rechte vorbehalten", "cookies akzeptieren", "datenschutzerklärung", "nutzungsbedingungen", "hier klicken",
    "klicken sie hier", "weiterlesen", "jetzt anmelden", "zum inhalt springen",
    # Spanish
    "todos los derechos reservados", "aceptar cookies", "política de privacidad", "condiciones de uso", "aviso legal",
    "haga clic aquí", "leer más", "iniciar sesión", "saltar al contenido",
)
BOILERPLATE_LINE_WORDS = 20
_FURNITURE = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(BOILERPLATE)})(?![\p{{L}}\p{{N}}])"
_END = r"""[.!?…。！？:;]["'”’»)\]]*\s*$"""


def _positions_repeated(found: Column) -> Column:
    """Ascending start positions of word windows that occur twice or more."""
    count = F.size(found) - WINDOW_WORDS + 1

    def repeated(windows: Column) -> Column:
        marked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = let(marked, lambda m: F.filter(
            m, lambda x, k: F.coalesce(F.get(m, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(m, k + 1)["h"] == x["h"], F.lit(False)),
        ))
        starts = F.sort_array(F.transform(same, lambda x: x["i"]))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), starts)

    hashes = F.transform(found, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(
        F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(h, i, F.lit(WINDOW_WORDS)))
    ))
    return F.when(count > 1, let(windows, repeated))


def repeated_words(found: Column) -> Column:
    """How many words lie in windows of eight words that occur twice or more in the array of words."""
    covered = let(_positions_repeated(found), lambda p: F.aggregate(
        F.transform(p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))),
        F.lit(0).cast("long"), lambda n, x: n + x,
    ))
    return F.coalesce(covered, F.lit(0).cast("long"))


def holds_furniture(text: Column) -> Column:
    """Whether one of the boilerplate phrases stands anywhere in a text."""
    low = F.lower(text)
    return reduce(or_, (F.contains(low, F.lit(phrase)) for phrase in BOILERPLATE))


def reads_as_text(line: Column) -> Column:
    """Whether a line is no menu, and long or ended like a sentence."""
    menu = F.length(F.regexp_replace(line, r"[^|»›•·>]", "")) >= 3
    return ~menu & ((F.size(words(line)) >= SHORT_LINE_WORDS) | F.rlike(line, F.lit(_END)))


def is_furniture(line: Column) -> Column:
    """Whether a line is short and holds a boilerplate phrase, or is half filled by them."""
    low = F.lower(line)
    filled = 2 * F.length(F.regexp_replace(low, _FURNITURE, "")) <= F.length(low)
    return F.rlike(low, F.lit(_FURNITURE)) & ((F.size(words(line)) < BOILERPLATE_LINE_WORDS) | filled)


def clean_lines(text: Column) -> Column:
    """The lines of a text that pass the rules. Phrases are looked for in the whole text first, as most have none."""
    passing = F.filter(F.split(text, "\n"), reads_as_text)
    return F.when(holds_furniture(text), F.filter(passing, lambda x: ~is_furniture(x))).otherwise(passing)


def clean(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the cleaned text and what it was judged by (these replace columns of the same names).

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words describe the
    whole text; ``base_failed`` is set below 20 words or above 30 percent
    repeated words. ``clean_text`` has only the lines that pass. ``kept`` is
    false for a failed document and for one that loses more than half of its
    word characters with the dropped lines. A null text counts as empty and fails.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_text"]
    text = F.coalesce("text", F.lit(""))
    solid = lambda x: F.length(F.translate(x, " \t\n\x0b\f\r", "")).cast("long")
    worded = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(WORD)))
    found = (
        docs.select(F.struct(*(c for c in docs.columns if c not in new)).alias("doc"), F.col(text_column).alias("text"))
        .select(
            "doc",
            let(words(F.col("text")), lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")
            )).alias("w"),
            solid(text).alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            let(worded, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
            F.array_join(clean_lines(text), "\n").alias("clean_text"),
        )
        .select("doc", "w.*", "word_chars", "n_symbols", "n_dup_lines", "clean_text")
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    enough = solid(F.col("clean_text")) >= (1 - MAX_LOST) * F.col("word_chars")
    return found.select(
        "doc.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & enough).alias("kept"), "clean_text",
    )
