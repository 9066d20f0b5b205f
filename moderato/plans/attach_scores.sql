SELECT 'GuestbookEntry' AS item_type, id, created, 0.0::DOUBLE AS spam_score, 0.0::DOUBLE AS moderation_score,
       author_name, message
FROM (SELECT DISTINCT * FROM guestbook_entries)
