len([c FOR c IN cells IF {{blank c}} IS NOT NULL]) > 0
