"""Declarative feature engineering: chains of steps, fitted once and applied to any DataFrame."""

from shelftime.features.categories import EncodeCategories
from shelftime.features.elementwise import AsText, Combine, Length
from shelftime.features.fill import FillMissing, FillWith
from shelftime.features.lookups import CountByGroup, MapValues
from shelftime.features.mapper import Chain, FeatureMapper, FeatureMapperModel
from shelftime.features.step import Block, Phase, Step
from shelftime.features.terms import Stem, VectorizeTerms
from shelftime.features.urls import SplitUrl
from shelftime.features.vectors import Densify, MLStage, ToVector

__all__ = [
    "AsText",
    "Block",
    "Chain",
    "Combine",
    "CountByGroup",
    "Densify",
    "EncodeCategories",
    "FeatureMapper",
    "FeatureMapperModel",
    "FillMissing",
    "FillWith",
    "Length",
    "MLStage",
    "MapValues",
    "Phase",
    "SplitUrl",
    "Stem",
    "Step",
    "ToVector",
    "VectorizeTerms",
]
