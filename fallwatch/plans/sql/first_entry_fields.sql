SELECT customerName, email, phone, birthDay FROM changes
