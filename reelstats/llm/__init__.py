"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames;
``jobs`` applies the operators to the tables of a folder.

* ``warc``          - WARC archives written and read as chunked record tables.
* ``toxicity``      - classifier chain of linear models.
* ``pieces``        - subword encoding by a max-plus scan, and decoding.
* ``decontaminate`` - benchmark phrases found through an FM-index per shard.
* ``exact_dedup``   - exact duplicates through a cuckoo-filter index.
* ``main_text``     - article text of web pages by a conditional random field.
* ``chat``          - conversations formatted with Spark expressions only.
* ``language``      - language by n-gram kernels and ridge regression.
* ``simhash``       - near duplicates by fingerprints in vantage-point trees.
* ``quality``       - quality by compression against good and bad text.

Nothing else in the library imports this package.
"""
