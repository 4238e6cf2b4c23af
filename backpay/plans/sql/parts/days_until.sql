((epoch_us($1) - epoch_us(date_opened)) / 86400e6)
