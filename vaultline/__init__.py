"""vaultline: a Spark-native loader for a telecom operator's yearly warehouse.

The package types raw staged feeds into year partitions (the lake and the
warehouse ODS), builds the per-user traffic mart, stages feeds with MD5 hash
keys, loads an insert-only Data Vault (hubs, links, satellites), runs
data-quality expectations and reconciliations, and flattens landed launch
JSON documents into partitioned CSV.  Every step is a DataFrame plan built
from Spark's built-in functions.
"""

__version__ = "0.1.0"
