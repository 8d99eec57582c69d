"""DataFrame operators: standardization, audits, Elo, rolling form, features, pricing."""
