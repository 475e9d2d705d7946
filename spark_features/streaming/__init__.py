"""Structured Streaming: score arriving transactions with batch-fitted statistics."""

from spark_features.streaming.features import (
    read_stream_table,
    score_stream,
    start_feature_stream,
    write_feature_stream,
)

__all__ = ["read_stream_table", "score_stream", "start_feature_stream", "write_feature_stream"]
