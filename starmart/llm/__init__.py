"""Operations for preparing training text: deduplication, extraction, tokens, filters and scores."""
