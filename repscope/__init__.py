"""repscope: lexicon-based sentiment scoring and reputation reports on Spark.

Posts are cleaned, tokenised and scored against per-language stop, positive
and negative word lists; scores feed per-campaign stores, windowed live
previews and reputation reports, in batch jobs and Structured Streaming.
"""
