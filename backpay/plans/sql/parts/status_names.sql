('open', 'dismissed', 'withdrawn', 'pending appeal', 'overturned', 'amount exceeds statutory limit',
'pending enforcement', 'affirmed', 'claimant_won', 'paid', 'closed')
