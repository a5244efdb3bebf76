"""Broadcast a tokenizer file to the executors and cache the components that each worker builds from it."""

from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from tillroll.llm.pretokens import Pretokenizer
from tillroll.llm.ragged import Ragged

Part = TypeVar("Part")

# Larger than other batch sizes, because downstream work runs once per distinct word in a batch.
BATCH_BYTES = 6 << 20

_component_cache: dict[tuple[str, Callable], object] = {}


class TokenizerFile:
    """A ``tokenizers`` library ``.json`` file. It is only a few megabytes, so it is read once and broadcast."""

    def __init__(self, spark: SparkSession, path: str):
        content = Path(path).read_bytes()
        self.digest = xxhash.xxh3_128_hexdigest(content)
        self._definition = spark.sparkContext.broadcast(content.decode())
        self.part(Pretokenizer)

    def part(self, factory: Callable[[str], Part]) -> Part:
        """Return the component that ``factory`` builds from the tokenizer JSON, cached for the life of the process."""
        if (self.digest, factory) not in _component_cache:
            _component_cache[self.digest, factory] = factory(self._definition.value)
        return _component_cache[self.digest, factory]

    def encode(
        self, texts: pa.Array, encode_words: Callable[[pa.Array], Ragged]
    ) -> Ragged:
        """Encode texts as token ids, calling ``encode_words`` on distinct words. Special tokens keep their own ids."""
        pretokenizer = self.part(Pretokenizer)
        words = pretokenizer.split(texts)
        arrow_mask = pc.is_in(
            words.distinct, pa.array(list(pretokenizer.specials), words.distinct.type)
        )
        is_special = arrow_mask.to_numpy(zero_copy_only=False)
        special_ids = [
            [pretokenizer.specials[word.decode()]]
            for word in words.distinct.filter(is_special).to_pylist()
        ]
        ids = Ragged.merge(
            is_special,
            Ragged.of_lists(special_ids),
            encode_words(words.distinct.filter(~is_special)),
        )
        return ids.take(words.numbers.values).joined(words.numbers.offsets)
