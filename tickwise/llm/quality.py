"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in expression over the text of one row, so judging a
corpus is a scan without a shuffle and without Python on the executors.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.expressions import let

WINDOW_WORDS = 3
SPACE = "[\\x20\\x09-\\x0D]"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOL_CHARS = "#*$%&|<>"

# Frequent function words, a line or more per language.
STOP_WORDS = (
    "the of and to in a is that for it on with as be at by this was are from or "  # English
    "le la les de des et en un une du que est pour dans qui sur pas au par "  # French
    "der die das und den von zu mit sich des auf ist im nicht ein eine "  # German
    "el los las y del se por con para una su al lo como "  # Spanish
    "het een van dat niet zijn voor met ook maar nie vir wat "  # Dutch, Afrikaans
    "och att som för inte är med av til ikke det er på og ekki við það "  # Swedish, Danish, Norwegian, Icelandic
    "não os uma com mais il di che non per è della și nu cu care els amb és non unha "  # Portuguese to Galician
    "nie na się do jest że je že ve si som sa ktoré so da za ki ne "  # Polish, Czech, Slovak, Croatian, Slovenian
    "и в не на что с по как это і у та що це се от са за је да "  # Russian, Ukrainian, Bulgarian, Serbian
    "ja on ei että oli ning see ka az és hogy nem egy "  # Finnish, Estonian, Hungarian
    "ve bir bu için ile və üçün bu да мен және бұл "  # Turkish, Azerbaijani, Kazakh
    "के है में की और से को का এবং এই করে না کے میں کی ہے اور आहे आणि या छ र मा"  # Hindi to Nepali
).split()
# From this many bytes a character on, a text is in a script other than Latin.
# Many languages written so have no stop words here and can't be judged by them.
OTHER_SCRIPT_BYTES = 1.5


@dataclass(frozen=True)
class Rule:
    """Keep a text only if ``measure`` / ``per`` compares with ``bound`` as ``test`` says."""

    name: str
    measure: str
    per: str | None
    test: str
    bound: float


# The bounds are wide on purpose: they cut markup debris, symbol soup and
# repeated boilerplate, and leave ordinary prose of any language alone.
RULES: tuple[Rule, ...] = (
    Rule("word_length_low", "word_chars", "n_words", ">=", 2.0),
    Rule("word_length_high", "word_chars", "n_words", "<=", 15.0),
    Rule("symbols", "n_symbols", "n_words", "<=", 0.25),
    Rule("repeated_lines", "n_dup_lines", "n_lines", "<=", 0.5),
    Rule("stop_words", "n_stop_words", "n_latin_words", ">=", 0.01),
)

TESTS = {"<=": operator.le, ">=": operator.ge}


def compile_rules(rules: Sequence[Rule], measures: Column) -> Column:
    """The names of the rules that a struct of measures breaks, as one array.

    Ratios are compared as ``measure <= bound * per``, so nothing is divided by zero.
    """
    broken = []
    for rule in rules:
        scale = F.lit(float(rule.bound)) * (measures[rule.per] if rule.per else F.lit(1.0))
        broken.append(F.when(~TESTS[rule.test](measures[rule.measure].cast("double"), scale), F.lit(rule.name)))
    return F.filter(F.array(*broken), lambda name: name.isNotNull()) if broken else F.array().cast("array<string>")


def sorted_windows(words: Column, width: int = WINDOW_WORDS) -> Column:
    """The text's windows of ``width`` words as (hash, place), sorted, so that equal ones are neighbours."""
    last = F.size(words) - width
    return F.when(
        last >= 1,
        F.sort_array(
            F.transform(
                F.sequence(F.lit(0), last),
                lambda i: F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(width))).alias("h"), i.alias("i")),
            )
        ),
    )


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that is found at least twice in the text."""

    def starts(windows: Column) -> Column:
        same = lambda at, w: F.coalesce(F.get(windows, at)["h"] == w["h"], F.lit(False))
        return F.sort_array(
            F.transform(F.filter(windows, lambda w, i: same(i - 1, w) | same(i + 1, w)), lambda w: w["i"])
        )

    covered = F.aggregate(
        let(sorted_windows(words), starts),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("at")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW_WORDS), i - acc["at"])).alias("n"), i.alias("at")),
        lambda acc: acc["n"],
    )
    return F.coalesce(covered, F.lit(0))


def measure(text: Column) -> Column:
    """A struct of counts for one text.

    Words are runs of anything but ASCII white space.  Lines are split at
    ``\\n`` and count only if they hold a word.
    """
    parts = F.struct(
        F.filter(F.split(text, SPACE + "+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACE_CHARS, "") != "").alias("lines"),
    )

    def counts(part: Column) -> Column:
        words, lines = part["words"], part["lines"]
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(F.translate(text, SPACE_CHARS, "")),
            "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOL_CHARS, "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
            "n_latin_words": F.when(F.octet_length(text) < OTHER_SCRIPT_BYTES * F.length(text), F.size(words)).otherwise(0),
            "n_repeat_words": repeated_words(words),
        }
        return F.struct(*(column.cast("long").alias(name) for name, column in named.items()))

    return let(parts, counts)


def verdict(text: Column, rules: Sequence[Rule], min_words: int, max_repeat_percent: int) -> Column:
    """A struct of the measures of a text, ``base_failed``, ``broken_rules`` and ``kept``."""

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
        names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "n_repeat_words")
        broken = compile_rules(rules, m)
        return F.struct(
            *(m[name].alias(name) for name in names),
            failed.alias("base_failed"),
            broken.alias("broken_rules"),
            (~failed & (F.size(broken) == 0)).alias("kept"),
        )

    return let(measure(F.coalesce(text, F.lit(""))), judged)


def judge(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Measures of every document, the rules it breaks and whether it stays.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeat_percent`` of their words in repeated 3-word windows.  Null and
    empty texts have no words and so fail; repeated rows are judged one by one;
    other columns of ``docs`` are ignored, and an empty table gives an empty one.
    """
    found = verdict(F.col(text_column), rules, min_words, max_repeat_percent)
    return docs.select(F.col(id_column), found.alias("_found")).select(id_column, "_found.*")


def keep_good(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_words: int = 50, max_repeat_percent: int = 50,
    text_column: str = "text",
) -> DataFrame:
    """The documents that pass, with all their columns; still one scan."""
    return docs.where(verdict(F.col(text_column), rules, min_words, max_repeat_percent)["kept"])
