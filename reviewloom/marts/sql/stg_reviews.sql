SELECT helpful_vote, parent_asin, rating, text FROM ${staged_review_rows}
