"""The marketplace feature recipe, which maps 30 listing columns to at most 179 numeric features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.ml.feature import StopWordsRemover

from shelftime import schema
from shelftime.features.categories import EncodeCategories
from shelftime.features.elementwise import AsText
from shelftime.features.fill import FillWith
from shelftime.features.lookups import CountByGroup
from shelftime.features.mapper import Chain, FeatureMapper
from shelftime.features.terms import Stem, VectorizeTerms
from shelftime.functions.text import clean_text, comma_tokens


@dataclass(frozen=True)
class StopWords:
    """Stop word lists: words ``removed`` before building n-grams, and words left ``unstemmed``."""

    removed: Sequence[str] = ()
    unstemmed: Sequence[str] = ()

    @classmethod
    def french(cls) -> "StopWords":
        """Load Spark's default French stop words for both lists. Requires an active session."""
        words = tuple(StopWordsRemover.loadDefaultStopWords("french"))
        return cls(words, words)


def build_text_chains(
    stop_words: StopWords, vectorizer: VectorizeTerms | None = None
) -> dict[str, Chain]:
    """Build a chain for each text column: comma-separated tags, phrases and stemmed descriptions.

    For descriptions, accents are stripped before stemming and stop words are removed after it.
    """
    vectorizer = replace(
        vectorizer or VectorizeTerms(), stop_words=tuple(stop_words.removed)
    )
    stemmer = Stem(tuple(stop_words.unstemmed))
    steps = {
        schema.TAGS: [replace(vectorizer, tokenizer=comma_tokens)],
        schema.PHRASE: [vectorizer],
        schema.DESCRIPTION: [clean_text, stemmer, replace(vectorizer, fold=False)],
    }
    return {column: Chain(column, [AsText(), *steps[column]]) for column in steps}


@dataclass(frozen=True)
class Recipe:
    """Configuration for the listing features.

    Attributes:
        terms: The text vectoriser. Defaults to binary indicators for the top 50 1- to 3-grams by
            document frequency.
        category_columns: The categorical columns to encode by rank.
        number_columns: The numeric columns to pass through, with missing values filled with -999.
    """

    terms: VectorizeTerms = VectorizeTerms()
    category_columns: Sequence[str] = schema.CATEGORY_COLUMNS
    number_columns: Sequence[str] = schema.NUMBER_COLUMNS

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> "Recipe":
        """Build a recipe from parsed JSON, where ``terms`` holds ``VectorizeTerms`` arguments."""
        return cls(**{**config, "terms": VectorizeTerms(**config.get("terms", {}))})

    def without(self, *columns: str) -> "Recipe":
        """Return a copy of the recipe that excludes the given categorical or numeric columns."""
        return replace(
            self,
            category_columns=[
                name for name in self.category_columns if name not in columns
            ],
            number_columns=[
                name for name in self.number_columns if name not in columns
            ],
        )


def build_listing_mapper(
    stop_words: StopWords,
    keys: Sequence[str] = schema.LISTING_KEYS,
    recipe: Recipe = Recipe(),
) -> FeatureMapper:
    """Build the feature mapper for listings.

    It produces two shop counts, term vectors for three text columns, encoded categories, and
    numeric columns with missing values filled.
    """
    chains = [
        Chain([schema.SHOP, schema.PRODUCT], [CountByGroup()]),
        *build_text_chains(stop_words, recipe.terms).values(),
        Chain(recipe.category_columns, [EncodeCategories()]),
        Chain(recipe.number_columns, [FillWith(schema.MISSING_NUMBER)]),
    ]
    return FeatureMapper(chains, keys)
