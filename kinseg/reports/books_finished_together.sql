-- uses: recent_reading
-- Lists every reader's pairs of books, which only a small table allows.
WITH finished AS (
    SELECT member_code, book_code, count(*) OVER (PARTITION BY book_code) AS finishers
    FROM recent_reading
    WHERE is_completion AND member_code IS NOT NULL AND book_code IS NOT NULL
    GROUP BY member_code, book_code
)
SELECT one.book_code,
    row_number() OVER (PARTITION BY one.book_code ORDER BY count(*) DESC, other.book_code)::INT AS pair_rank,
    other.book_code AS other_book, count(*) AS shared_readers, count(*) / one.finishers AS confidence
FROM finished AS one
JOIN finished AS other ON one.member_code = other.member_code AND one.book_code <> other.book_code
GROUP BY one.book_code, one.finishers, other.book_code
HAVING count(*) >= 3
QUALIFY pair_rank <= 5
