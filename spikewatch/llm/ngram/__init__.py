"""An n-gram language model stored in a sharded Elias-Fano trie (Pibiri and Venturini, 2019). See ``model``."""
