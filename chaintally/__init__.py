"""An address ledger for UTXO chains, built and analysed with Spark."""
