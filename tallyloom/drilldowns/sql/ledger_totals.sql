SELECT count(*) AS postings, coalesce(sum(amount), 0)::BIGINT AS balance FROM $journal_lines
