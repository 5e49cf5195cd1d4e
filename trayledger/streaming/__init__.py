"""Tables that Structured Streaming updates incrementally as log records arrive.

Records can arrive weeks late, or years late after a clock reset, and none may be dropped, so no
watermark could ever evict a row from a state store. Per-record state is stored in Parquet tables
instead, and each micro-batch reads back only the keys it affects.
"""
