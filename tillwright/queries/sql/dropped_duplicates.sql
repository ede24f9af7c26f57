SELECT dropped.seq, dropped.event_id, kept.seq AS kept_seq,
    [dropped.user_id, dropped.event, dropped.amount, dropped.ts]
        IS NOT DISTINCT FROM [kept.user_id, kept.event, kept.amount, kept.ts] AS identical,
    dropped.valid AND NOT kept.valid AS hidden_valid
FROM shop AS dropped JOIN first_copies_of_shop AS kept ON dropped.event_id IS NOT DISTINCT FROM kept.event_id
WHERE dropped.seq <> kept.seq
