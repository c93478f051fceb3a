"""A Katz backoff language model, trained on a full corpus and stored in sharded tables.

With c* the Good-Turing discounted count, h a history and h' that history without its oldest word::

    P(w | h) = c*(h w) / total(h)        if h w was seen
             = backoff(h) * P(w | h')    otherwise

``backoff(h)`` redistributes the mass freed by discounting to the words not seen after h, so that P(. | h) sums to
exactly one. The mass freed from unigrams is the probability of the unknown word.

N-grams are sharded by their last two words and histories by all their words, so the continuations of a frequent word
are spread across all shards. Counts are never pruned, and only the counts of counts are collected to the driver.
Words are identified by 64-bit hashes, and n-grams by their word IDs.
"""

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch import files
from fallwatch.llm.arrays import (
    factorize_keys,
    representative_indices,
    hash_rows,
    lengths_to_offsets,
    factorize_rows,
)
from fallwatch.llm.blocks import (
    BUNDLE_BYTES,
    Block,
    Bundles,
    Shards,
    to_block_columns,
    cogroup_blocks,
    write_bucketed_blocks,
)
from fallwatch.llm.tables import in_fold, read_table, materialize
from fallwatch.llm.words import Words, text_bytes
from fallwatch.llm.workers import Columns
from fallwatch.session import new_scratch_path

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

_UNKNOWN, _START, _FIRST_WORD = 0, 1, 2
_END_HASH = 0
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

Keys = list[np.ndarray]


def good_turing_cuts(frequencies: Mapping[int, int]) -> np.ndarray:
    """Return the Katz discount to subtract from each count up to ``MAX_DISCOUNTED_COUNT``, given counts of counts.

    Falls back to 0.5 where ``frequencies`` is too sparse or irregular to give a discount ratio between 0 and 1.
    """
    discounts = np.zeros(MAX_DISCOUNTED_COUNT + 2)
    singletons = frequencies.get(1, 0)
    correction = (
        (MAX_DISCOUNTED_COUNT + 1)
        * frequencies.get(MAX_DISCOUNTED_COUNT + 1, 0)
        / singletons
        if singletons
        else 1
    )
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        ratio = 0.0
        if correction < 1 and frequencies.get(count):
            adjusted_count = (
                (count + 1) * frequencies.get(count + 1, 0) / frequencies[count]
            )
            ratio = (adjusted_count / count - correction) / (1 - correction)
        discounts[count] = count * (1 - ratio) if 0 < ratio < 1 else 0.5
    return discounts


@dataclass(frozen=True)
class SmoothingParams:
    """Parameters shared by all shards: the discounts for each order and the unigram totals."""

    cuts: Mapping[int, np.ndarray]
    tokens: int
    words: int
    freed: float

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts - self.cuts[order][np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]

    def word_totals(self) -> tuple[float, float]:
        return _reserve_unseen_mass(np.float64(self.tokens), np.float64(self.freed))


def _reserve_unseen_mass(
    total: np.ndarray, unseen_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a pseudocount of one where discounting freed no mass, so that no word has zero probability."""
    return total + (unseen_mass == 0), unseen_mass + (unseen_mass == 0)


def _key_columns(keys: Keys) -> Block:
    return {f"w{i}": column for i, column in enumerate(keys)}


def _get_keys(table: Block, width: int) -> Keys:
    return [table[f"w{i}"] for i in range(width)]


def _factorize_ngram_keys(keys: Keys) -> tuple[Keys, np.ndarray]:
    """Return the distinct keys and each input key's index into them."""
    codes = factorize_rows(*keys)
    indices = representative_indices(codes)
    return [column[indices] for column in keys], codes


def _sum_by_group(
    codes: np.ndarray, values: np.ndarray, min_length: int = 0
) -> np.ndarray:
    return np.bincount(codes, values, min_length).astype(values.dtype)


def _sum_by_suffix(
    table: Block | None, width: int, suffixes: Keys, *columns: str
) -> list[np.ndarray]:
    """For each suffix, sum ``columns`` over the shard rows whose key ends with it."""
    if table is None:
        return [np.zeros(len(suffixes[0])) for _ in columns]
    table_suffixes = _get_keys(table, width)[-len(suffixes) :]
    codes = factorize_rows(
        *(np.concatenate(pair) for pair in zip(table_suffixes, suffixes))
    )
    table_codes, query_codes = np.split(codes, [len(table_suffixes[0])])
    return [
        _sum_by_group(table_codes, table[name], len(codes)).take(query_codes)
        for name in columns
    ]


def _tokenize(texts: pa.ChunkedArray) -> Block:
    """Return a bundle's distinct token hashes, each token's index into them, and the token count of each text."""
    words = Words([text.lower() for text in text_bytes(texts)])
    hashes, codes = factorize_keys(
        np.insert(words.hashes(), words.offsets[1:], _END_HASH)
    )
    return {"hashes": hashes, "codes": codes, "lengths": words.counts + 1}


class _BundleTokens:
    """The tokens of one bundle, with their vocabulary IDs and counts."""

    def __init__(self, bundle: Block, shards: Shards, word_replies: Block) -> None:
        self._codes = bundle["codes"]
        self._known = shards.answers(word_replies, bundle["hashes"])
        self.lengths = bundle["lengths"]
        self.offsets = lengths_to_offsets(bundle["lengths"])
        self.ids = self._known["id"].take(self._codes)

    @cached_property
    def counts(self) -> np.ndarray:
        return self._known["count"].take(self._codes)

    def histories(self, width: int) -> Keys:
        """Return the ``width`` word IDs before each token, oldest first, left-padding each text with start tokens."""
        columns = [self.ids]
        for _ in range(width):
            columns.insert(0, np.roll(columns[0], 1))
            columns[0][self.offsets[:-1]] = _START
        return columns[:-1]

    def ngrams(self, order: int) -> Keys:
        return [*self.histories(order - 1), self.ids]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1])


def _count_words(bundles: Bundles) -> DataFrame:
    """Build (word, id, count), sharded by word hash. Frequent words get small IDs, which compress well."""
    shards = bundles.shards

    def count_bundle(_: int, bundle: Block) -> Block:
        return {
            "to": shards.owners(bundle["hashes"]),
            "word": bundle["hashes"],
            "count": np.bincount(bundle["codes"]),
        }

    def assign_ids(shard_id: int, partial_counts: Block) -> Columns:
        words, codes = factorize_keys(partial_counts["word"])
        counts = _sum_by_group(codes, partial_counts["count"])
        ranks = representative_indices(np.argsort(-counts, kind="stable"))
        return to_block_columns(
            shard_id,
            {
                "word": words,
                "id": _FIRST_WORD + shard_id + shards.count * ranks,
                "count": counts,
            },
        )

    return cogroup_blocks(assign_ids, None, shards.send(count_bundle, bundles.blocks))


def _look_up_words(
    blocks: DataFrame, vocabulary: DataFrame, shards: Shards
) -> DataFrame:
    """Look up the ID and count of each bundle's distinct words, materialized because every later pass needs them."""

    def build_request(bundle_id: int, bundle: Block) -> Block:
        return shards.ask(bundle_id, bundle["hashes"], word=bundle["hashes"])

    def handle_request(
        _: int, shard: Block | None, request: Block | None
    ) -> Block | None:
        if request is None:
            return None
        ids = np.full(len(request["word"]), _UNKNOWN)
        counts = np.zeros(len(request["word"]), np.int64)
        if shard:
            indices = np.searchsorted(shard["word"][:-1], request["word"])
            found = shard["word"][indices] == request["word"]
            ids[found], counts[found] = (
                shard["id"][indices[found]],
                shard["count"][indices[found]],
            )
        return Shards.reply(request, id=ids, count=counts)

    return materialize(
        shards.send(handle_request, vocabulary, shards.send(build_request, blocks)),
        "word-ids",
    )


def _count_ngrams(bundles: Bundles, word_ids: DataFrame, order: int) -> DataFrame:
    """Build shards of (w0, w1, ..., count, word_count). Lower-order counts are obtained by summing within a shard."""
    shards = bundles.shards

    def aggregate_counts(
        keys: Keys, counts: np.ndarray, word_counts: np.ndarray
    ) -> tuple[Keys, Block]:
        keys, codes = _factorize_ngram_keys(keys)
        return keys, {
            **_key_columns(keys),
            "count": _sum_by_group(codes, counts),
            "word_count": word_counts[representative_indices(codes)],
        }

    def count_bundle(_: int, bundle: Block, word_replies: Block) -> Block:
        tokens = _BundleTokens(bundle, shards, word_replies)
        keys, columns = aggregate_counts(
            tokens.ngrams(order), np.ones_like(tokens.ids), tokens.counts
        )
        return {"to": shards.owners(hash_rows(*keys[-2:])), **columns}

    def merge_counts(shard_id: int, partials: Block) -> Columns:
        _, columns = aggregate_counts(
            _get_keys(partials, order), partials["count"], partials["word_count"]
        )
        return to_block_columns(shard_id, columns)

    return cogroup_blocks(
        merge_counts, None, shards.send(count_bundle, bundles.blocks, word_ids)
    )


def _fit_smoothing(
    vocabulary: DataFrame, ngrams: DataFrame, order: int
) -> SmoothingParams:
    def build_histograms(counts_by_order: Mapping[int, np.ndarray]) -> Columns:
        num_bins = MAX_DISCOUNTED_COUNT + 3
        binned = [
            (np.minimum(counts, num_bins - 1), counts)
            for counts in counts_by_order.values()
        ]
        return {
            "order": np.repeat(list(counts_by_order), num_bins),
            "count": np.tile(np.arange(num_bins), len(counts_by_order)),
            "ngrams": np.concatenate(
                [np.bincount(bins, minlength=num_bins) for bins, _ in binned]
            ),
            "tokens": np.concatenate(
                [_sum_by_group(bins, counts, num_bins) for bins, counts in binned]
            ),
        }

    def bin_words(_: int, shard: Block) -> Columns:
        return build_histograms({1: shard["count"]})

    def bin_ngrams(_: int, shard: Block) -> Columns:
        keys = _get_keys(shard, order)
        counts = shard["count"]
        return build_histograms(
            {
                n: _sum_by_group(factorize_rows(*keys[-n:]), counts)
                for n in range(2, order + 1)
            }
        )

    schema = "order long, count long, ngrams long, tokens long"
    histograms = cogroup_blocks(bin_words, vocabulary, schema=schema).union(
        cogroup_blocks(bin_ngrams, ngrams, schema=schema)
    )
    totals = (
        histograms.groupBy("order", "count")
        .agg(F.sum("ngrams"), F.sum("tokens"))
        .collect()
    )
    frequencies = {
        n: {count: freq for row_order, count, freq, _ in totals if row_order == n}
        for n in range(1, order + 1)
    }
    discounts = {
        n: good_turing_cuts(count_freqs) for n, count_freqs in frequencies.items()
    }
    return SmoothingParams(
        discounts,
        tokens=sum(tokens for row_order, _, _, tokens in totals if row_order == 1),
        words=sum(frequencies[1].values()),
        freed=sum(
            discount * frequencies[1].get(count, 0)
            for count, discount in enumerate(discounts[1])
        ),
    )


def _history_sums(
    ngrams: DataFrame,
    order: int,
    width: int,
    smoothing: SmoothingParams,
    shards: Shards,
) -> DataFrame:
    """Compute each n-gram shard's partial sums over the words seen after each history of ``width`` words.

    The three sums are the raw counts, the mass freed by discounting, and the discounted counts one order lower.
    """

    def compute_partial_sums(_: int, shard: Block) -> Block:
        keys = _get_keys(shard, order)[-width - 1 :]
        counts = shard["count"]
        lower_order_counts = shard["word_count"]
        if width > 1:
            suffix_codes = factorize_rows(*keys[1:])
            lower_order_counts = _sum_by_group(suffix_codes, counts)[suffix_codes]
        codes = factorize_rows(*keys)
        indices = representative_indices(codes)
        counts = _sum_by_group(codes, counts)
        histories, codes = _factorize_ngram_keys(
            [column[indices] for column in keys[:-1]]
        )
        return {
            "to": shards.owners(hash_rows(*histories)),
            **_key_columns(histories),
            "total": _sum_by_group(codes, counts),
            "freed": _sum_by_group(
                codes, counts - smoothing.discounted(width + 1, counts)
            ),
            "lower": _sum_by_group(
                codes, smoothing.discounted(width, lower_order_counts[indices])
            ),
        }

    return shards.send(compute_partial_sums, ngrams)


def _look_up_histories(
    histories: DataFrame, width: int, requests: DataFrame, shards: Shards
) -> DataFrame:
    """Look up the total and backoff weight of each requested history. Unseen histories get total 0 and weight 1."""

    def handle_request(
        _: int, shard: Block | None, request: Block | None
    ) -> Block | None:
        if request is None:
            return None
        total, backoff = _sum_by_suffix(
            shard, width, _get_keys(request, width), "total", "backoff"
        )
        return Shards.reply(
            request,
            total=total.astype(np.int64),
            backoff=np.where(total > 0, backoff, 1.0),
        )

    return shards.send(handle_request, histories, requests)


def _backoff_weights(
    sums: DataFrame,
    width: int,
    lower_order: DataFrame | None,
    smoothing: SmoothingParams,
    shards: Shards,
) -> DataFrame:
    """Build shards of (w0, ..., total, backoff). ``lower_order`` is the same table for histories one word shorter."""

    def build_request(shard_id: int, partials: Block) -> Block:
        suffixes, _ = _factorize_ngram_keys(_get_keys(partials, width)[1:])
        return shards.ask(shard_id, hash_rows(*suffixes), **_key_columns(suffixes))

    def compute_weights(
        shard_id: int, partials: Block, replies: Block | None = None
    ) -> Columns:
        histories, codes = _factorize_ngram_keys(_get_keys(partials, width))
        total, unseen_mass, lower_mass = (
            _sum_by_group(codes, partials[name]) for name in ("total", "freed", "lower")
        )
        total, unseen_mass = _reserve_unseen_mass(total, unseen_mass)
        lower_total, _ = smoothing.word_totals()
        if replies is not None:
            suffixes, suffix_codes = _factorize_ngram_keys(histories[1:])
            lower_total = shards.answers(replies, hash_rows(*suffixes))["total"][
                suffix_codes
            ]
        backoff = (unseen_mass / total) / ((lower_total - lower_mass) / lower_total)
        return to_block_columns(
            shard_id, {**_key_columns(histories), "total": total, "backoff": backoff}
        )

    if lower_order is None:
        return cogroup_blocks(compute_weights, None, sums)
    return cogroup_blocks(
        compute_weights,
        None,
        sums,
        _look_up_histories(
            lower_order, width - 1, shards.send(build_request, None, sums), shards
        ),
    )


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model. Each of its tables has ``shard_count`` blocks."""

    order: int
    smoothing: SmoothingParams
    shard_count: int
    vocabulary: DataFrame
    ngrams: DataFrame
    histories: Mapping[int, DataFrame]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        model_dir: str | None = None,
        bundle_bytes: int = BUNDLE_BYTES,
    ) -> "KatzModel":
        """Fit on all n-grams up to ``order`` in each full ``text``, writing to a new ``model_dir`` or shared scratch.

        Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended; a null or empty text has
        only the end token. Duplicate rows are counted again. With no rows, the unknown word has probability one.
        """
        if order < 2:
            raise ValueError("A backoff model needs an order of at least 2.")
        spark = docs.sparkSession
        model_dir = model_dir or new_scratch_path(spark, "katz")
        scratch_dir = new_scratch_path(spark, "bundles")
        bundles = Bundles.store(
            docs.select("text"), scratch_dir, bundle_bytes, _tokenize
        )
        shards = bundles.shards
        vocabulary = write_bucketed_blocks(
            _count_words(bundles), f"{model_dir}/vocabulary"
        )
        word_ids = _look_up_words(bundles.blocks, vocabulary, shards)
        ngrams = write_bucketed_blocks(
            _count_ngrams(bundles, word_ids, order), f"{model_dir}/ngrams"
        )
        files.remove(spark, scratch_dir)
        smoothing = _fit_smoothing(vocabulary, ngrams, order)
        histories = {}
        for width in range(1, order):
            sums = _history_sums(ngrams, order, width, smoothing, shards)
            weights = _backoff_weights(
                sums, width, histories.get(width - 1), smoothing, shards
            )
            histories[width] = write_bucketed_blocks(
                weights, f"{model_dir}/histories-{width}"
            )
        discounts = [values.tolist() for values in smoothing.cuts.values()]
        files.write_json(
            spark,
            f"{model_dir}/model.json",
            asdict(smoothing) | {"cuts": discounts, "shards": shards.count},
        )
        return cls(order, smoothing, shards.count, vocabulary, ngrams, histories)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "KatzModel":
        """Load a fitted model from ``model_dir``."""
        metadata = files.read_json(spark, f"{model_dir}/model.json")
        shard_count = metadata.pop("shards")
        discounts = dict(enumerate(np.array(metadata.pop("cuts")), 1))
        vocabulary, ngrams = (
            spark.read.parquet(f"{model_dir}/{table}")
            for table in ("vocabulary", "ngrams")
        )
        histories = {
            width: spark.read.parquet(f"{model_dir}/histories-{width}")
            for width in range(1, len(discounts))
        }
        return cls(
            len(discounts),
            SmoothingParams(discounts, **metadata),
            shard_count,
            vocabulary,
            ngrams,
            histories,
        )

    def score(
        self, docs: DataFrame, per_token: bool = False, bundle_bytes: int = BUNDLE_BYTES
    ) -> DataFrame:
        """Replace ``text`` with ``score``, the log10 probability of the full text, which is always finite.

        ``n_tokens`` is the token count and ``n_known`` the number of tokens seen in training. ``base_score`` is the
        baseline log10 probability under a unigram model with add-0.5 smoothing. With ``per_token``, ``token_scores``
        lists each token's log10 probability. Existing columns with these names are overwritten. All rows are
        returned, including duplicates, and a null text is scored as an empty one.
        """
        spark = docs.sparkSession
        bundles = Bundles.store(
            docs, new_scratch_path(spark, "bundles"), bundle_bytes, _tokenize
        )
        num_replicas = max(1, bundles.shards.count // self.shard_count)
        order = self.order
        smoothing = self.smoothing
        shards = Shards.of(spark, self.shard_count * num_replicas)
        word_ids = _look_up_words(
            bundles.blocks, self._copied(self.vocabulary, num_replicas), shards
        )

        def send_requests(
            key_fn: Callable[[_BundleTokens], Keys], shard_key_width: int
        ) -> DataFrame:
            def build_request(
                bundle_id: int, bundle: Block, word_replies: Block
            ) -> Block:
                keys, _ = _factorize_ngram_keys(
                    key_fn(_BundleTokens(bundle, shards, word_replies))
                )
                return shards.ask(
                    bundle_id, hash_rows(*keys[-shard_key_width:]), **_key_columns(keys)
                )

            return shards.send(build_request, bundles.blocks, word_ids)

        def look_up_counts(
            _: int, shard: Block | None, request: Block | None
        ) -> Block | None:
            if request is None:
                return None
            keys = _get_keys(request, order)
            counts = {
                f"count{n}": _sum_by_suffix(shard, order, keys[-n:], "count")[0]
                for n in range(2, order + 1)
            }
            return Shards.reply(
                request,
                **{name: values.astype(np.int64) for name, values in counts.items()},
            )

        def score_bundle(
            bundle: Block, word_replies: Block, *replies: Block
        ) -> Columns:
            return _score_tokens(
                _BundleTokens(bundle, shards, word_replies), replies, smoothing, shards
            )

        ngram_requests = send_requests(lambda tokens: tokens.ngrams(order), 2)
        lookups = [
            shards.send(
                look_up_counts, self._copied(self.ngrams, num_replicas), ngram_requests
            )
        ]
        for width, table in self.histories.items():
            history_requests = send_requests(
                lambda tokens, width=width: tokens.histories(width), width
            )
            lookups.append(
                _look_up_histories(
                    self._copied(table, num_replicas), width, history_requests, shards
                )
            )
        schema = _SCORES_SCHEMA + (", token_scores array<double>" if per_token else "")
        return bundles.annotated(
            score_bundle,
            schema,
            word_ids,
            materialize(lookups[0], "ngram-counts"),
            *lookups[1:],
        )

    def _copied(self, table: DataFrame, num_replicas: int) -> DataFrame:
        """Replicate each shard, so that scoring a corpus far larger than the model is not bottlenecked on a few."""
        if num_replicas == 1:
            return table
        first_replica = F.col("block") * num_replicas
        return table.withColumn(
            "block",
            F.explode(F.sequence(first_replica, first_replica + num_replicas - 1)),
        )


def _score_tokens(
    tokens: _BundleTokens,
    replies: tuple[Block, ...],
    smoothing: SmoothingParams,
    shards: Shards,
) -> Columns:
    """Score each token, given the lookup replies for its n-gram and for its histories of each width."""
    order = len(replies)
    ngrams, ngram_codes = _factorize_ngram_keys(tokens.ngrams(order))
    counts = shards.answers(replies[0], hash_rows(*ngrams[-2:]))

    def probability(n: int) -> np.ndarray:
        if n == 1:
            total, unseen_mass = smoothing.word_totals()
            return (
                np.where(
                    tokens.counts > 0,
                    smoothing.discounted(1, tokens.counts),
                    unseen_mass,
                )
                / total
            )
        histories, codes = _factorize_ngram_keys(tokens.histories(n - 1))
        history_stats = shards.answers(replies[n - 1], hash_rows(*histories))
        total, backoff = (history_stats[name][codes] for name in ("total", "backoff"))
        count = counts[f"count{n}"][ngram_codes]
        return np.where(
            count > 0,
            smoothing.discounted(n, count) / np.maximum(total, 1),
            backoff * probability(n - 1),
        )

    scores = np.log10(probability(order))
    base_scores = np.log10(
        (tokens.counts + 0.5) / (smoothing.tokens + 0.5 * (smoothing.words + 1))
    )
    return {
        "n_tokens": tokens.lengths,
        "n_known": tokens.per_text((tokens.counts > 0).astype(np.int64)),
        "base_score": tokens.per_text(base_scores),
        "score": tokens.per_text(scores),
        "token_scores": pa.ListArray.from_arrays(
            tokens.offsets.astype(np.int32), scores
        ),
    }


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log probability with a model fitted on the 80% training split."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(1).alias("held_out")
    )
    model = KatzModel.fit(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.smoothing.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
