"""DataFrame-to-DataFrame operators: cleaning, snapshots, KPIs, analyses, ledger,
movements, history, quality, models and the synthetic-case generator."""
