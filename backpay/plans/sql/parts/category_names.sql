('minimum wage', 'prevailing wage', 'tips', 'deductions', 'overtime', 'breaks', 'unpaid wages',
'benefits')
