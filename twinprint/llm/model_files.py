"""Save and load fitted models, so that a model trained once can score many corpora.

A model is stored as a Parquet table with one row per array, serialized in NumPy's ``.npy`` format.
Spark handles the I/O, so any storage it supports works. Nothing is pickled, so loading a model
executes no code from the files.
"""

import io
from collections.abc import Iterator, Mapping
from dataclasses import fields, is_dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from twinprint.errors import InputError
from twinprint.llm.language_model import LanguageModel, Lexicon
from twinprint.llm.recurrent import Network
from twinprint.sources.tables import read_parquet, create_report_df

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a ``Forest``, ``ToxicityModel`` or ``LanguageModel`` to a new directory."""
    if isinstance(model, LanguageModel):
        model.rare_words.write.parquet(f"{path}/rare_words")
        save_model(spark, model.lexicon.value, f"{path}/lexicon")
        save_model(spark, model.network, f"{path}/network")
    else:
        arrays = _flatten(model, type(model).__name__)
        create_report_df(spark, arrays, "name string, content binary").coalesce(
            1
        ).write.parquet(path)


def load_model(spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load a model written by ``save_model``. Raises ``InputError`` if it is of another type."""
    if model_cls is LanguageModel:
        return LanguageModel(
            load_model(spark, Network, f"{path}/network"),
            spark.sparkContext.broadcast(load_model(spark, Lexicon, f"{path}/lexicon")),
            read_parquet(spark, f"{path}/rare_words"),
        )
    arrays = dict(
        read_parquet(spark, f"{path}/*.parquet").select("name", "content").collect()
    )
    try:
        return _unflatten(model_cls, model_cls.__name__, arrays)
    except KeyError as missing_key:
        raise InputError(
            f"{path} holds no {model_cls.__name__}: it lacks {missing_key}"
        ) from None


def _flatten(value: object, name: str) -> Iterator[tuple[str, bytes]]:
    if is_dataclass(value):
        for field in fields(value):
            yield from _flatten(getattr(value, field.name), f"{name}.{field.name}")
    else:
        np.save(buffer := io.BytesIO(), value, allow_pickle=False)
        yield name, buffer.getvalue()


def _unflatten(
    target_type: type[Model], name: str, arrays: Mapping[str, bytes]
) -> Model:
    if is_dataclass(target_type):
        return target_type(
            *(
                _unflatten(field.type, f"{name}.{field.name}", arrays)
                for field in fields(target_type)
            )
        )
    value = np.load(io.BytesIO(arrays[name]), allow_pickle=False)
    return value if target_type is np.ndarray else value.item()
