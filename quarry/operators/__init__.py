"""DataFrame transforms behind each job: shop events, word counts, exposure indexes and
reports, sampling, and general relational operators."""
