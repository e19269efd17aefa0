"""Secrets in texts: random-looking strings and passwords, with false positives removed by a forest.

Candidates are long strings with a digit or a known beginning, and whatever stands after a key word such as
`password` and an equals sign or colon, however short. A random forest, trained from labelled
findings, decides which are secrets by their length, the changes between kinds of characters,
how much of them dictionary words cover, the path of the text, and the words beside them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import stored

#: The length from which a string with a digit is a candidate wherever it stands.
SHORTEST = 16
#: The length from which the value after a key word is one.
SHORTEST_NAMED = 4
KEY_WORDS = r"(?i)token|secret|passw|pwd|api.?key|auth|credential|bearer|private.?key|access.?key"
#: A key word at the end of a name, then the mark that assigns a value.
NAMED = r"(?i)(?:token|secret|passw(?:or)?d|passwd|pwd|key|auth|credentials?|bearer)[\w.-]{0,20} =$"
#: White space, quotes, brackets, and the mark between the parameters of an address.
BREAKS = r"[\s\"'`,;()<>{}\[\]|]+|&(?=\w+ =)"
#: How widely used services begin their keys, which may lack digits.
KEY_STARTS = r"gh[pousr]_|github_pat_|glpat-|AKIA|ASIA|AIza|xox[abprs]-|[rs]k_live_|[rs]k_test_|npm_|eyJ"
#: Texts without a match hold no candidate, so they aren't split. Every part starts at a digit
#: or an assigning mark and looks back from there, as most characters are neither.
MAY_HOLD = (
    r"[0-9](?:[^\s\"'`,;()<>{}\[\]|]{7}|(?<=[^\s\"'`,;()<>{}\[\]|]{8}[0-9]))"
    r"|[=:](?<=(?i:token|secret|passw|pwd|key|auth|credential|bearer)[\w.-]{0,20}[\"'`]?\s{0,3}[=:])|://[^\s/:@]*:[^\s/@]+@"
    rf"|(?:{KEY_STARTS})[\w.-]{{12}}"
)
#: The whole form of these keys, and of signed web tokens.
KNOWN_FORMATS = (
    r"^(?:gh[pousr]_[A-Za-z0-9]{20,}|github_pat_\w{20,}|glpat-[\w-]{20,}|(?:AKIA|ASIA)[A-Z0-9]{16}|AIza[\w-]{35}"
    r"|xox[abprs]-[\w-]{10,}|[rs]k_(?:live|test)_[A-Za-z0-9]{16,}|npm_[A-Za-z0-9]{36}|eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+)$"
)
#: Numbers, mail addresses, pages, machines, digests of files and commits, and words joined by marks.
HARMLESS = (
    r"^[0-9.:/+-]+$|@[\w-]+\.|://|^www\.|^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$"
    r"|^(?:[A-Za-z]+|[0-9]+)(?:[-_./#?%&]+(?:[A-Za-z]+|[0-9]+))+$"
)
FEATURES = (
    "length",
    "digits",
    "capitals",
    "hexadecimal",
    "marks",
    "transitions",
    "dictionary",
    "known_format",
    "harmless_format",
    "path_words",
    "key_word_before",
    "assigned",
    "named",
    "number_beside",
)


def separated(text: Column) -> Column:
    """The text with every assigned value written as a word that starts with an equals sign.

    `https://user:word@host` reads as `https://user password =word @host`.
    """
    in_address = F.regexp_replace(text, r"(://[^\s/:@]*):([^\s/@]+)@", "$1 password =$2 @")
    return F.regexp_replace(in_address, r"(?::?=|:)[\s\"'`]{0,4}(?=[^\s=:/\\\"'`])", " =")


def find_candidates(documents: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """Every candidate with its place: `key`, `path`, `place`, `value`, `before` and `after`.

    `place` counts the words of the text. `before` holds the two words in front, and an equals
    sign if the candidate is a value assigned to them.
    """
    rows = documents.where(documents[text].rlike(MAY_HOLD)).select(
        documents[key].alias("key"), documents[path].alias("path"), F.split(separated(documents[text]), BREAKS).alias("words")
    )

    def beside(place: Column, offset: int) -> Column:
        return F.coalesce(F.get("words", place + offset), F.lit(""))

    def before(place: Column, word: Column) -> Column:
        return F.concat(beside(place, -2), F.lit(" "), beside(place, -1), F.when(word.startswith("="), " =").otherwise(""))

    numbered = F.transform("words", lambda word, place: F.struct(place.alias("place"), word.alias("word")))
    wanted = F.filter(
        numbered,
        lambda w: (F.length(w["word"]) >= SHORTEST) & w["word"].rlike(f"[0-9]|{KEY_STARTS}")
        | w["word"].startswith("=") & before(w["place"], w["word"]).rlike(NAMED),
    )
    place, word = F.col("found.place"), F.col("found.word")
    found = rows.withColumn("found", F.explode(wanted)).select("key", "path", place, word, before(place, word).alias("before"), beside(place, 1).alias("after"))
    named = F.col("before").rlike(NAMED)
    # A password may begin or end with any mark; around other strings, marks belong to the sentence.
    value = F.when(named, F.regexp_replace("word", r"^=|[.:]+$", "")).otherwise(F.regexp_replace("word", r"^[^A-Za-z0-9]+|[^A-Za-z0-9=]+$", ""))
    return found.select("key", "path", "place", value.alias("value"), "before", "after").where(F.length("value") >= F.when(named, SHORTEST_NAMED).otherwise(SHORTEST))


def common_words(documents: DataFrame, most: int = 1_000, text: str = "text") -> list[str]:
    """The `most` frequent words of four letters or more, counted over all documents."""
    words = documents.select(F.explode(F.regexp_extract_all(F.lower(documents[text]), F.lit(r"(\p{L}{4,})"))).alias("word"))
    return [row[0] for row in words.groupBy("word").count().orderBy(F.col("count").desc(), "word").limit(most).collect()]


def with_features(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the columns that the forest looks at."""
    length = F.length("value").cast("double")

    def share(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern)) / length

    runs = F.regexp_extract_all(F.lower("value"), F.lit(r"(\p{L}{4,})"))
    known = F.array(*map(F.lit, dictionary)).cast("array<string>")
    covered = F.aggregate(F.filter(runs, lambda run: F.array_contains(known, run)), F.lit(0), lambda total, run: total + F.length(run))
    return candidates.withColumns(
        {
            "length": length,
            "digits": share("[0-9]"),
            "capitals": share("[A-Z]"),
            "hexadecimal": share("[0-9a-fA-F]"),
            "marks": share("[^A-Za-z0-9]"),
            "transitions": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"),
            "dictionary": covered / length,
            "known_format": F.col("value").rlike(KNOWN_FORMATS).cast("double"),
            "harmless_format": F.col("value").rlike(HARMLESS).cast("double"),
            "path_words": F.coalesce(F.col("path").rlike(r"(?i)test|example|sample|doc"), F.lit(False)).cast("double"),
            "key_word_before": F.col("before").rlike(KEY_WORDS).cast("double"),
            "assigned": F.col("before").endswith(" =").cast("double"),
            "named": F.col("before").rlike(NAMED).cast("double"),
            "number_beside": F.concat_ws(" ", "before", "after").rlike("[0-9]").cast("double"),
        }
    )


def evident_labels(candidates: DataFrame) -> DataFrame:
    """Findings that label themselves: `label` 1 or 0, others left out.

    Keys in the format of a known service are secrets, and so are values after a key word that
    mix letters with digits, capitals or marks. Plain words after a key word are none, nor are
    numbers, addresses, digests and joined words elsewhere.
    """
    value, named = F.col("value"), F.col("before").rlike(NAMED)
    mixed = value.rlike("[A-Za-z]") & value.rlike("[0-9]|[^A-Za-z0-9]|[a-z][A-Z]") & ~value.rlike("://")
    label = (
        F.when(value.rlike(KNOWN_FORMATS) | named & mixed, 1.0)
        .when(named & value.rlike(r"^[A-Za-z]?[a-z]{1,14}$"), 0.0)
        .when(~named & ~F.col("before").rlike(KEY_WORDS) & value.rlike(HARMLESS), 0.0)
    )
    return candidates.withColumn("label", label).where("label is not null")


@dataclass(frozen=True)
class SecretFilter:
    """A trained forest, or one answer for everything if all labels were alike."""

    dictionary: list[str]
    forest: RandomForestClassificationModel | None
    always: float = 0.0

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add `score`, the forest's probability that the candidate is a secret."""
        if self.forest is None:
            return candidates.withColumn("score", F.lit(self.always))
        described = VectorAssembler(inputCols=[*FEATURES], outputCol="features").transform(with_features(candidates, self.dictionary))
        scored = self.forest.transform(described)
        return scored.select(*candidates.columns, F.get(vector_to_array("probability"), F.lit(1)).alias("score"))


def train(findings: DataFrame, dictionary: list[str], sample_rows: int = 20_000, trees: int = 30) -> SecretFilter:
    """Learn from candidates with a `label` of 1 (a secret) or 0; about `sample_rows` are used.

    Each label gives up to half of them, so that rare secrets aren't lost among the others.
    """
    counts = {row["label"]: row["count"] for row in findings.groupBy("label").count().collect()}
    if len(counts) < 2:
        return SecretFilter(dictionary, None, next(iter(counts), 0.0))
    place = F.pmod(F.xxhash64("value", "before", F.lit(4)), F.lit(1_000_000))
    chosen = [(F.col("label") == label) & (place < int(1_000_000 * min(1.0, sample_rows / 2 / n))) for label, n in counts.items()]
    sample = stored(findings.where(reduce(Column.__or__, chosen)))
    described = VectorAssembler(inputCols=[*FEATURES], outputCol="features").transform(with_features(sample, dictionary))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=5, featureSubsetStrategy="sqrt").fit(described.select("features", "label"))
    return SecretFilter(dictionary, forest)


def find_secrets(documents: DataFrame, findings: DataFrame | None = None, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """One row per secret: the key, `place` (its word's number), `value` and `score`.

    `findings` are labelled candidates to learn from; without them, those candidates of the
    documents serve that leave no doubt. NULL and empty texts hold none.
    """
    candidates = stored(find_candidates(documents, key, text, path))
    labelled = evident_labels(candidates) if findings is None else findings
    model = train(labelled, common_words(documents, text=text))
    return model.score(candidates).where("score >= 0.5").select(F.col("key").alias(key), "place", "value", "score")
