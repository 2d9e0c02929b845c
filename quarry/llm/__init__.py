"""Operations for preparing web-scale text: URL rules, archive derivatives, toxicity, main-text
extraction, sharding, benchmark decontamination, near-duplicates, tokenising, fingerprints and
personal data. ``queries`` binds each of them to named Parquet tables."""
