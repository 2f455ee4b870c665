"""One code dictionary shared by several category columns.

``StringIndexer`` numbers each column on its own, so equal text in two columns
gets two codes. ``SharedVocabulary`` learns one dictionary over all its input
columns: the distinct values, numbered 0..n-1 in ascending code-point order. A
value the dictionary has not seen gets code n.

The dictionary is a DataFrame: it is learned with a distributed ``distinct``,
numbered without a single-task window, saved as Parquet with the model, and
applied with joins. Its entry count and byte size are measured when it is
learned; the lookup is broadcast only while it is within ``maxBroadcastBytes``,
and beyond that it is an ordinary shuffled join.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.operators.cleaning import UNKNOWN
from parcelcast.operators.numbering import number_in_order

#: Largest dictionary that is broadcast unless a caller says otherwise.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


class _SharedVocabularyParams(HasInputCols, HasOutputCols):
    nullToken = Param(
        Params._dummy(), "nullToken", "text that stands for a missing value",
        typeConverter=TypeConverters.toString,
    )
    maxBroadcastBytes = Param(
        Params._dummy(), "maxBroadcastBytes",
        "largest dictionary, in bytes, that is broadcast to the tasks instead of joined by shuffle",
        typeConverter=TypeConverters.toInt,
    )

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(nullToken=UNKNOWN, maxBroadcastBytes=MAX_BROADCAST_BYTES)

    def _filled(self, df: DataFrame, col: str):
        return F.coalesce(F.col(col).cast("string"), F.lit(self.getOrDefault(self.nullToken)))


def distinct_values(df: DataFrame, cols, null_token: str = UNKNOWN) -> DataFrame:
    """Distinct values found in any of ``cols``, nulls read as ``null_token``."""
    filled = [F.coalesce(F.col(c).cast("string"), F.lit(null_token)) for c in cols]
    return df.select(F.explode(F.array(*filled)).alias("value")).distinct()


def vocabulary(df: DataFrame, cols, null_token: str = UNKNOWN) -> DataFrame:
    """(value, code): codes 0..n-1 in ascending code-point order of the values."""
    return number_in_order(distinct_values(df, cols, null_token), ["value"], "code")


class SharedVocabulary(Estimator, _SharedVocabularyParams, MLReadable, MLWritable):
    """Learns one dictionary over all input columns."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, nullToken=UNKNOWN,
                 maxBroadcastBytes=MAX_BROADCAST_BYTES):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "SharedVocabularyModel":
        vocab = vocabulary(dataset, self.getInputCols(), self.getOrDefault(self.nullToken))
        size, nbytes = dictionary_size(vocab)
        model = SharedVocabularyModel(vocab, size, nbytes)
        model._set(
            inputCols=self.getInputCols(), outputCols=self.getOutputCols(),
            nullToken=self.getOrDefault(self.nullToken),
            maxBroadcastBytes=self.getOrDefault(self.maxBroadcastBytes),
        )
        return model._resetUid(self.uid)

    def write(self) -> MLWriter:
        return DefaultParamsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return DefaultParamsReader(cls)


def dictionary_size(vocab: DataFrame) -> tuple[int, int]:
    """Entry count and an upper estimate of the in-memory bytes of a (value, code) table."""
    row = vocab.agg(F.count(F.lit(1)).alias("n"),
                    F.coalesce(F.sum(F.octet_length("value") + F.lit(_ENTRY_OVERHEAD)),
                               F.lit(0)).alias("bytes")).first()
    return int(row["n"]), int(row["bytes"])


# Per-entry bytes besides the text: hash-table slot, row header, code and length.
_ENTRY_OVERHEAD = 48


class SharedVocabularyModel(Model, _SharedVocabularyParams, MLReadable, MLWritable):
    """Replaces each input column's values by their dictionary codes."""

    def __init__(self, vocabulary: DataFrame | None = None, size: int = 0,
                 nbytes: int | None = None):
        super().__init__()
        self.vocabulary = vocabulary
        self.size = int(size)
        self.nbytes = int(nbytes) if nbytes is not None else None

    def broadcastable(self) -> bool:
        """True when the measured dictionary fits the broadcast limit."""
        if self.nbytes is None:
            self.size, self.nbytes = dictionary_size(self.vocabulary)
        return self.nbytes <= self.getOrDefault(self.maxBroadcastBytes)

    def _lookup(self) -> DataFrame:
        table = self.vocabulary.select(F.col("value").alias("_vocab_value"),
                                       F.col("code").alias("_vocab_code"))
        return F.broadcast(table) if self.broadcastable() else table

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Every column joins the same dictionary plan, so Spark builds (and, when
        # small, broadcasts) it once and reuses it for all the lookups.
        if not self.broadcastable():
            return self._with_shuffled_lookups(dataset)
        out = dataset
        lookup = self._lookup()
        for i, (src, dst) in enumerate(zip(self.getInputCols(), self.getOutputCols())):
            table = lookup.alias(f"_vocab{i}")
            value, code = F.col(f"_vocab{i}._vocab_value"), F.col(f"_vocab{i}._vocab_code")
            out = out.join(table, self._filled(out, src) == value, "left")
            out = out.withColumn(dst, F.coalesce(code, F.lit(self.size))).drop(value).drop(code)
        return out

    def _with_shuffled_lookups(self, dataset: DataFrame) -> DataFrame:
        """The codes for a dictionary too large to send to every task.

        Each column is looked up among its own distinct values only, which are few for most columns
        and then broadcast by the planner. The missing-value token, which may fill most cells of
        every column, has a known code and takes no part in the joins.
        """
        token = self.getOrDefault(self.nullToken)
        missing = self.vocabulary.where(F.col("value") == token).first()
        missing_code = F.lit(missing["code"] if missing else self.size)
        lookup, out = self._lookup(), dataset
        for i, (src, dst) in enumerate(zip(self.getInputCols(), self.getOutputCols())):
            present = F.nullif(self._filled(dataset, src), F.lit(token))
            own = dataset.select(present.alias("_vocab_value")).where("_vocab_value is not null").distinct()
            table = own.join(lookup, "_vocab_value").alias(f"_vocab{i}")
            value, code = F.col(f"_vocab{i}._vocab_value"), F.col(f"_vocab{i}._vocab_code")
            text = F.nullif(self._filled(out, src), F.lit(token))
            out = out.join(table, text == value, "left")
            found = F.when(text.isNull(), missing_code).otherwise(F.coalesce(code, F.lit(self.size)))
            out = out.withColumn(dst, found).drop(value).drop(code)
        return out

    def write(self) -> MLWriter:
        return _SharedVocabularyWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _SharedVocabularyReader(cls)


class _SharedVocabularyWriter(MLWriter):
    def __init__(self, instance: SharedVocabularyModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        self.instance.broadcastable()
        DefaultParamsWriter.saveMetadata(
            self.instance, path, self.sparkSession,
            extraMetadata={"size": self.instance.size, "bytes": self.instance.nbytes},
        )
        self.instance.vocabulary.write.mode("overwrite").parquet(f"{path}/data")


class _SharedVocabularyReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> SharedVocabularyModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        vocab = self.sparkSession.read.parquet(f"{path}/data")
        model = self.cls(vocab, metadata["size"], metadata.get("bytes"))
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model._resetUid(metadata["uid"])
