SELECT email, birthDay FROM records
